"""PII entity detection: regex patterns, check digit validation and mention normalization."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"
NAME_KINDS = (FEMALE, MALE, SURNAME)
# Kinds whose mentions may differ in the separators between their characters.
SEPARATED_KINDS = ("iban", "card", "ssn", "phone")

# Common given names by gender and script.
GIVEN_NAMES = {
    FEMALE: {
        "Latin": "Alice Amina Ana Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Jane Jennifer Jessica Julia Katrin Laura Linda Lucía Maria María Marie Mary Monika "
        "Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula Yuki",
        "Cyrillic": "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Greek": "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    },
    MALE: {
        "Latin": "Ahmed Andreas Antonio Carlos Charles Daniel David François Hans Hiroshi Jacques James Javier "
        "John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Omar Pablo "
        "Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang",
        "Cyrillic": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "Greek": "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
    },
}
# Honorifics, keyed by the kind assigned to a given name that follows them.
TITLES = {
    FEMALE: "Mrs Ms Miss Mme Mlle Madame Frau Sra Señora Госпожа Κυρία",
    MALE: "Mr Sir Monsieur Herr Sr Señor Господин Κύριος",
    SURNAME: "Dr Prof",
}

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_SECRET_LABEL = r"""(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']? ?[:=] ?["']?"""
# Java regexes for entities identifiable by format. The first match takes precedence. Only secrets have a capture
# group: they are identified by their label and may look like any number. Placeholder blanks are not matched.
PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "secret": r"(?=[\w+/-]{16})(AKIA[A-Z\d]{16}|(?:gh[pousr]_|sk-|xox[bp]-)[\w-]{20,}+"
    rf"|(?<={_SECRET_LABEL})[_+/-]*+[\w+/-]++(?:\.[\w+/-]{{16,}}+){{0,4}})",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?={_HEXTET}+:)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?=[+(\d])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ ().-]{0,2}\d){7,14})",
}
COUNTRY_CODE = r"^(?:\+?1(?=(?:\D*\d){10}$)|\+\d{1,3}(?=\D)|\+\d{2})"


def _build_alternation(word_lists: Iterable[str]) -> str:
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


_STRUCTURED_ENTITY = "|".join(PATTERNS.values())
# Cheap prefilter: nearly every structured entity contains or follows one of these characters.
_TRIGGER_CHARS = "[0123456789@:=_-]"
_GIVEN = {
    kind: _build_alternation(scripts.values()) for kind, scripts in GIVEN_NAMES.items()
}
_TITLE = rf"{_build_alternation(TITLES.values())}\.? "
_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}{0,29}(?:-\p{Lu}\p{L}{1,29})?"
_PERSON = (
    rf"(?=\p{{Lu}}){_START}(?=\p{{L}}++\.? \p{{Lu}})"
    rf"(?:(?:{_TITLE}){{1,3}}(?:{_NAME} )?|(?:(?:{'|'.join(_GIVEN.values())}) ){{1,2}}){_NAME}{_END}"
)


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. `otherwise` can be chained onto the result."""
    return reduce(lambda acc, case: acc.when(*case), cases, F)


def case_by_kind(kind: Column, cases: Mapping[str | tuple[str, ...], Column]) -> Column:
    """Build a CASE WHEN expression on `kind`. Each key of `cases` is a kind or a tuple of kinds."""
    return case_when(
        (kind.isin(kinds if isinstance(kinds, str) else list(kinds)), cases[kinds])
        for kinds in cases
    )


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: (F.ascii(digit) - 48) * (1 + i % 2),
    )
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    codes = F.transform(
        F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), ""),
        lambda c: F.ascii(c),
    )
    return F.aggregate(
        codes,
        F.lit(0),
        lambda acc, code: F.when(code < 65, acc * 10 + code - 48).otherwise(
            acc * 100 + code - 55
        )
        % 97,
    )


def casefold_name(name: Column) -> Column:
    """Case-fold a name, including characters such as ß where lowercasing does not reverse uppercasing."""
    # The trim stops Spark's optimizer from simplifying lower(upper(x)) to lower(x).
    return F.lower(F.trim(F.upper(name)))


def has_structured_entity(text: Column) -> Column:
    """Return whether the text matches the pattern of any entity other than a name."""
    return (text.rlike(_TRIGGER_CHARS) | text.contains("AKIA")) & text.rlike(
        f"{_START}(?:{_STRUCTURED_ENTITY}){_END}"
    )


def extract_names(text: Column) -> Column:
    """Extract the `word` and `kind` of each part of a name that follows a title or starts with a known given name."""

    def parse_name(full_name: Column) -> Column:
        words = F.split(F.regexp_replace(full_name, f"^(?:{_TITLE})+", ""), " ")

        def classify_word(word: Column, i: Column) -> Column:
            given_name_cases = [
                (word.rlike(f"^{pattern}$"), kind) for kind, pattern in _GIVEN.items()
            ]
            title_cases = [
                (full_name.rlike(rf"^{_build_alternation([titles])}\.? "), kind)
                for kind, titles in TITLES.items()
            ]
            kind = case_when(
                [(i == F.size(words) - 1, SURNAME), *given_name_cases, *title_cases]
            )
            return F.struct(
                casefold_name(word).alias("word"),
                kind.alias("kind"),
                word.alias("spelling"),
            )

        return F.transform(words, classify_word)

    return F.array_distinct(
        F.flatten(
            F.transform(F.regexp_extract_all(text, F.lit(_PERSON), 0), parse_name)
        )
    )


def mention_pattern(names: Column) -> Column:
    """Build a per-row regex matching structured entities and each name part, including standalone or in uppercase."""
    spellings = F.transform(
        names["spelling"],
        lambda word: F.concat(F.lit("|"), word, F.lit("|"), F.upper(word)),
    )
    longest_first = F.array_join(F.sort_array(spellings, asc=False), "")
    return F.concat(
        F.lit(f"{_START}(?:{_STRUCTURED_ENTITY}"), longest_first, F.lit(f"){_END}")
    )


def classify_mention(mention: Column, known_kind: Column) -> Column:
    """Return the kind inferred from a mention's context, falling back to the first pattern that it matches."""
    pattern_cases = [
        (mention.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS.items()
    ]
    return F.coalesce(known_kind, case_when(pattern_cases), F.lit("secret"))


def country_code(mention: Column, kind: Column) -> Column:
    """Extract a phone number's non-identifying country code prefix, or an empty string for other kinds."""
    return F.when(
        kind == "phone", F.regexp_extract(mention, COUNTRY_CODE, 0)
    ).otherwise("")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Normalize a mention to its entity's canonical value, ignoring case, separators or country code by kind."""
    national_number = F.substr(mention, F.length(country_code(mention, kind)) + 1)
    cases = {
        SEPARATED_KINDS: F.regexp_replace(national_number, r"\P{Alnum}", ""),
        NAME_KINDS: casefold_name(mention),
        "secret": mention,
    }
    return case_by_kind(kind, cases).otherwise(F.lower(mention))


def has_valid_check_digits(value: Column, kind: Column) -> Column:
    """Return whether the check digits are valid. Kinds without check digits always pass."""
    return case_by_kind(
        kind, {"card": luhn_remainder(value) == 0, "iban": iban_remainder(value) == 1}
    ).otherwise(True)
