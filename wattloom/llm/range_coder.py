"""An adaptive context-mixing range coder for one block of token ids.

A block's ids are split into *lanes* of consecutive ids. Each lane has its own range coder, and all lanes
advance in lockstep under one shared model, so each step is a few NumPy operations vectorized across lanes.
The model is reset for every block and uses only integer arithmetic, so decoding is identical on every machine.
"""

import numpy as np

from wattloom.llm.arrays import lengths_to_offsets

ID_BITS = 20
MAX_IDS = 1 << ID_BITS
# Must be below 512 so that the step number fits in the nine remaining bits of a 32-bit entry.
LANE_IDS = 496
# A range is at most 62 bits wide and is renormalized by one 32-bit digit whenever it drops below 30 bits.
FULL_RANGE = 1 << 62
LEAST_RANGE = 1 << 30
DIGIT_BITS = 32
DIGIT_MASK = (1 << DIGIT_BITS) - 1
ORDER_2_SLOTS, ORDER_2_STRIDE = 1 << 18, 162_013
# Order-0 counts are halved until their sum is below this limit.
ORDER_0_TOTAL = 1 << 20
# Caps a prediction's weight at this multiple of the order-0 total, keeping the overall total below LEAST_RANGE.
MAX_ODDS = 63
REFRESH_STEPS = 64


def _sign_mask(values: np.ndarray) -> np.ndarray:
    """Return -1 for negative 32-bit values and 0 otherwise. This is much cheaper to apply than a boolean mask."""
    return values >> 31


class ContextMixer:
    """Predicts each lane's next id as a weighted sum of three context models.

    Order 0 is the frequency of each id so far. Orders 1 and 2 each predict the id that has usually followed
    the previous one or two ids, with a confidence of 0 to 3. Each prediction's weight is learned from the
    hit rate observed in the same state: the two confidences and whether the predictions agree.
    """

    def __init__(self, vocab_size: int, n_lanes: int) -> None:
        self._step = 0
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        # An entry packs the step that wrote it, the confidence and the predicted id. Slot conflicts keep the maximum.
        self._entries = np.zeros(ORDER_2_SLOTS + vocab_size, np.int32)
        self._last = np.zeros(n_lanes, np.int32)
        self._slots = np.zeros((2, n_lanes), np.intp)
        self._outcomes = np.tile([0, 1, 1, 16], 32)
        self._refresh()
        self._predict()

    def _refresh(self) -> None:
        if self._uncounted:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
        frequencies = (
            self._counts >> (int(self._counts.sum()) // ORDER_0_TOTAL).bit_length()
        ) + 1
        self._cumulative = lengths_to_offsets(frequencies).astype(np.int32)
        self._id_at: np.ndarray | None = None

    def _predict(self) -> None:
        entries = self._entries[self._slots]
        self._guesses, self._confidences = (
            entries & (MAX_IDS - 1),
            entries >> ID_BITS & 3,
        )
        self._states = (
            self._confidences[0] << 3
            | self._confidences[1] << 1
            | (self._guesses[0] == self._guesses[1])
        )
        both_hit, order_2_hit, order_1_hit, both_missed = self._outcomes.reshape(
            -1, 4
        ).T
        order_0_total = int(self._cumulative[-1])
        weights = np.minimum(
            order_0_total
            * np.array([order_1_hit, order_2_hit + both_hit])
            // both_missed,
            order_0_total * MAX_ODDS,
        )
        self._weights = weights.astype(np.int32).take(self._states, axis=1, mode="wrap")
        self.totals = self._weights[0] + self._weights[1] + order_0_total

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain the targets."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), np.diff(self._cumulative)
            )
        # Subtract the prediction weight below each target to get its position in the order-0 distribution.
        offsets = targets - self._cumulative.take(self._guesses, mode="wrap")
        order_2_is_lower = _sign_mask(self._guesses[1] - self._guesses[0])
        offsets[0] -= self._weights[1] & order_2_is_lower
        offsets[1] -= self._weights[0] & ~order_2_is_lower
        weight_below = np.minimum(offsets & _sign_mask(~offsets), self._weights)
        return self._id_at.take(
            targets - weight_below[0] - weight_below[1], mode="wrap"
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval within `totals`, and update the model for the next step."""
        errors = self._guesses - ids
        too_low = _sign_mask(errors)
        missed = too_low | _sign_mask(-errors)
        weight_below = self._weights & too_low
        weight_within = self._weights & ~missed
        indices = ids.astype(np.intp)
        starts = self._cumulative[indices]
        ends = self._cumulative[1:][indices]
        interval = (
            starts + weight_below[0] + weight_below[1],
            ends - starts + weight_within[0] + weight_within[1],
        )

        self._step += 1
        self._outcomes += np.bincount(
            self._states << 2 | missed[1] & 2 | missed[0] & 1,
            minlength=len(self._outcomes),
        )
        # A hit raises the confidence and a miss lowers it. A miss at zero replaces the prediction with the actual id.
        confidences = self._confidences + (missed | 1)
        keep_mask = _sign_mask(~confidences)
        confidences -= confidences >> 2
        entries = (((confidences << ID_BITS) + errors) & keep_mask) + (
            ids | self._step << (ID_BITS + 2)
        )
        np.maximum.at(self._entries, self._slots.ravel(), entries.ravel())
        self._uncounted.append(ids)
        if self._step % REFRESH_STEPS == 0 or self._step.bit_count() == 1:
            self._refresh()
        self._slots[0] = ids + ORDER_2_SLOTS
        self._slots[1] = (self._last * ORDER_2_STRIDE + ids) & (ORDER_2_SLOTS - 1)
        self._last = ids
        self._predict()
        return interval


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    return -(-n_tokens // LANE_IDS), min(n_tokens, LANE_IDS)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Range-encode ids below `vocab_size`. The output is each lane's digit count, followed by each lane's digits."""
    if (
        vocab_size > MAX_IDS
        or len(ids)
        and not 0 <= ids.min() <= ids.max() < vocab_size
    ):
        raise ValueError(f"ids must be at least 0 and below {min(vocab_size, MAX_IDS)}")
    n_lanes, n_steps = _lane_shape(len(ids))
    model = ContextMixer(vocab_size, n_lanes)
    lows = np.zeros(n_lanes, np.int64)
    ranges = np.full(n_lanes, FULL_RANGE)
    # Each lane's lower bounds, flushed at every renormalization. They overlap by one digit and are summed later.
    flushed_lows, n_digits = [], np.full(n_lanes, 2)
    for step_ids in (
        np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps).T
    ):
        units = ranges // model.totals
        starts, widths = model.advance(step_ids.astype(np.int32))
        lows += units * starts
        ranges = units * widths
        renorm_lanes = np.flatnonzero(ranges < LEAST_RANGE)
        flushed_lows.append((renorm_lanes, lows[renorm_lanes]))
        n_digits[renorm_lanes] += 1
        lows[renorm_lanes] = 0
        ranges[renorm_lanes] <<= DIGIT_BITS
    digits = np.zeros(n_digits.sum(), np.int64)
    positions = lengths_to_offsets(n_digits)
    for lanes, values in [*flushed_lows, (np.arange(n_lanes), lows)]:
        positions[lanes] += 1
        digits[positions[lanes]] = values
    while (carries := digits >> DIGIT_BITS).any():
        digits &= DIGIT_MASK
        digits[:-1] += carries[1:]
    return n_digits.astype("<u2").tobytes() + digits.astype("<u4").tobytes()


def decode(encoded: bytes, n_tokens: int, vocab_size: int) -> np.ndarray:
    """Decode `n_tokens` ids from the output of `encode`."""
    n_lanes, n_steps = _lane_shape(n_tokens)
    model = ContextMixer(vocab_size, n_lanes)
    digits = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.int64)
    positions = (
        lengths_to_offsets(np.frombuffer(encoded, "<u2", n_lanes).astype(np.int64))[:-1]
        + 2
    )
    codes = digits[positions - 2] << DIGIT_BITS | digits[positions - 1]
    ranges = np.full(n_lanes, FULL_RANGE)
    ids = np.empty((n_steps, n_lanes), np.int32)
    for step in range(n_steps):
        units = ranges // model.totals
        ids[step] = step_ids = model.find((codes // units).astype(np.int32))
        starts, widths = model.advance(step_ids)
        codes -= units * starts
        ranges = units * widths
        renorm_lanes = np.flatnonzero(ranges < LEAST_RANGE)
        codes[renorm_lanes] = (
            codes[renorm_lanes] << DIGIT_BITS | digits[positions[renorm_lanes]]
        )
        positions[renorm_lanes] += 1
        ranges[renorm_lanes] <<= DIGIT_BITS
    return ids.T.ravel()[:n_tokens]
