"""Generate seeded surrogates that preserve an entity's kind, gender, script and format."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattloom.llm.pii_entities import (
    FEMALE,
    GIVEN_NAMES,
    MALE,
    NAME_KINDS,
    SEPARATED_KINDS,
    SURNAME,
    case_by_kind,
    country_code,
    case_when,
    iban_remainder,
    luhn_remainder,
)

# The first and last basic letter of each script.
ALPHABETS = {
    "Cyrillic": "ая",
    "Greek": "αρ",
    "Arabic": "اغ",
    "Hebrew": "את",
    "Devanagari": "कन",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Hangul": "가갛",
    "Han": "一乞",
}
# For synthetic names: consonants, vowels, female given name suffix and male given name suffix.
NAME_PHONEMES = {
    "Cyrillic": ["бвгдзклмнпрст", "аеиоу", "на", "мир"],
    "Greek": ["βγδζθκλμνπρτφ", "αεηιο", "να", "νος"],
    "Latin": ["bdfgklmnprstvz", "aeiou", "na", "rt"],
}
# Surname suffixes that indicate gender.
GENDERED_ENDING = "(?:[оеё]ва?|ина?|ская|ский|ος|ου|ης|ας|η|ski|ska|ová|ova|ov)$"
# Secret prefixes that identify only the issuer.
ISSUER_PREFIX = "^(?:AKIA|gh[pousr]_|sk-|xox[bp]-)"
# Number of attempts that sample from GIVEN_NAMES before falling back to synthetic names.
NAME_LIST_ATTEMPTS = 2
# After this many collisions, the values of an entity's exact format are considered exhausted and surrogates get longer.
EXACT_ATTEMPTS = 12


def _seeded_int(
    upper_bound: Column | int, seed: Column, *salts: Column | str
) -> Column:
    return F.pmod(F.xxhash64(seed, *map(F.lit, salts)), F.lit(upper_bound)).cast("int")


def _seeded_char(alphabet: Column, seed: Column, *salts: Column | str) -> Column:
    return F.substr(
        alphabet, _seeded_int(F.length(alphabet), seed, *salts) + 1, F.lit(1)
    )


def _scramble(value: Column, is_hex: Column, seed: Column) -> Column:
    """Replace each digit with a pseudorandom digit and each letter with one of the same script and case."""

    def get_alphabet(character: Column) -> Column:
        char_classes = [
            (character.between("0", "9"), string.digits),
            (is_hex & character.between("a", "f"), "abcdef"),
            (is_hex & character.between("A", "F"), "ABCDEF"),
            (character.between("a", "z"), string.ascii_lowercase),
            (character.between("A", "Z"), string.ascii_uppercase),
            *(
                (
                    character.rlike(rf"\p{{Is{script}}}"),
                    "".join(map(chr, range(ord(first), ord(last) + 1))),
                )
                for script, (first, last) in ALPHABETS.items()
            ),
            (character.rlike(r"[\p{L}\p{N}]"), string.ascii_lowercase),
        ]
        return case_when(char_classes).otherwise(character)

    alphabets = F.transform(F.regexp_extract_all(value, F.lit("."), 0), get_alphabet)
    return F.array_join(
        F.transform(alphabets, lambda alphabet, i: _seeded_char(alphabet, seed, i)), ""
    )


def _generate_name(
    value: Column, kind: Column, attempt: Column, seed: Column
) -> Column:
    def select_by_script(choices: dict[str, list[str]]) -> Column:
        cases = [
            (value.rlike(rf"^\p{{Is{script}}}"), " ".join(words))
            for script, words in choices.items()
        ]
        return F.split(case_when(cases).otherwise(" ".join(choices["Latin"])), " ")

    def sample_given_name(gender: str) -> Column:
        names = select_by_script(
            {
                script: names.lower().split()
                for script, names in GIVEN_NAMES[gender].items()
            }
        )
        return F.when(
            attempt < NAME_LIST_ATTEMPTS, names[_seeded_int(F.size(names), seed)]
        )

    phonemes = select_by_script(NAME_PHONEMES)
    syllables = F.transform(
        F.sequence(F.lit(0), 1 + F.floor(attempt / 2)),
        lambda i: F.concat(
            _seeded_char(phonemes[0], seed, "consonant", i),
            _seeded_char(phonemes[1], seed, "vowel", i),
        ),
    )
    suffix = case_by_kind(
        kind,
        {
            FEMALE: phonemes[2],
            MALE: phonemes[3],
            SURNAME: F.regexp_extract(value, GENDERED_ENDING, 0),
        },
    )
    synthetic_name = F.concat(F.array_join(syllables, ""), suffix)
    return F.coalesce(
        case_by_kind(
            kind, {gender: sample_given_name(gender) for gender in GIVEN_NAMES}
        ),
        synthetic_name,
    )


def _generate_ipv4(value: Column, attempt: Column, seed: Column) -> Column:
    def generate_octet(original: Column, i: Column) -> Column:
        same_length_cases = [
            (
                (attempt < EXACT_ATTEMPTS) & (F.length(original) == len(str(start))),
                start + _seeded_int(end - start, seed, i),
            )
            for start, end in ((1, 10), (10, 100), (100, 256))
        ]
        return (
            case_when(same_length_cases)
            .otherwise(_seeded_int(256, seed, i))
            .cast("string")
        )

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def generate_surrogate(
    value: Column, kind: Column, attempt: Column, seed: Column
) -> Column:
    """Generate a surrogate in the format of `value`, without computing its check digits.

    Non-identifying parts are preserved: a card's network, an IBAN's country, an email's top-level domain
    and a secret's issuer prefix.
    """
    prefixes = {"card": F.left(value, F.lit(1)), "iban": F.left(value, F.lit(2))}
    prefix = case_by_kind(
        kind, {**prefixes, "secret": F.regexp_extract(value, ISSUER_PREFIX, 0)}
    ).otherwise("")
    suffix = case_by_kind(
        kind, {"email": F.regexp_extract(value, r"\.[^.]+$", 0)}
    ).otherwise("")
    pad_length = case_by_kind(
        kind, {("email", "phone", "ssn", "secret"): attempt - EXACT_ATTEMPTS + 1}
    ).otherwise(0)
    body = F.substr(
        value,
        F.length(prefix) + 1,
        F.length(value) - F.length(prefix) - F.length(suffix),
    )
    full_hextets = F.regexp_replace(body, r"\p{XDigit}+", "a000")
    body = F.when(
        (kind == "ipv6") & (attempt >= EXACT_ATTEMPTS), full_hextets
    ).otherwise(body)
    is_hex = kind.isin("ipv6", "secret") & value.rlike(r"^[\p{XDigit}:-]+$")
    scrambled = F.concat(
        prefix,
        _scramble(F.concat(F.repeat(F.lit("0"), pad_length), body), is_hex, seed),
        suffix,
    )
    cases = {
        NAME_KINDS: _generate_name(value, kind, attempt, seed),
        "ipv4": _generate_ipv4(value, attempt, seed),
    }
    return case_by_kind(kind, cases).otherwise(scrambled)


def with_check_digits(candidate: Column, kind: Column) -> Column:
    """Recompute the check digits of a candidate card number or IBAN. Other kinds pass through."""
    digits = F.left(candidate, F.length(candidate) - 1)
    card = F.concat(
        digits,
        ((10 - luhn_remainder(F.concat(digits, F.lit("0")))) % 10).cast("string"),
    )
    check_digits = 98 - iban_remainder(F.overlay(candidate, F.lit("00"), 3))
    iban = F.overlay(candidate, F.lpad(check_digits.cast("string"), 2, "0"), 3)
    return case_by_kind(kind, {"card": card, "iban": iban}).otherwise(candidate)


def interleave(segments: Column, replacements: Column) -> Column:
    """Rejoin the segments of a split string, inserting the replacements in place of the delimiters."""
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def match_mention_format(
    mention: Column, kind: Column, value: Column, surrogate: Column
) -> Column:
    """Apply the mention's capitalization, separators and country code to the surrogate."""
    prefix = country_code(mention, kind)
    separators = F.split(F.substr(mention, F.length(prefix) + 1), r"\p{Alnum}")
    uppercase_branch = F.when(mention == F.upper(mention), F.upper(surrogate))
    cases = {
        SEPARATED_KINDS: F.concat(
            prefix, interleave(separators, F.split(surrogate, ""))
        ),
        "secret": surrogate,
    }
    return (
        case_by_kind(kind, cases)
        .when(mention == value, surrogate)
        .otherwise(uppercase_branch.otherwise(F.initcap(surrogate)))
    )
