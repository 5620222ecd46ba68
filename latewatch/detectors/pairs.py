"""Vectorized double-double arithmetic, accurate to about 30 digits (Dekker, 1971)."""

from dataclasses import dataclass

import numpy as np

# The powers of ten that are exactly representable as floats.
_POWERS_OF_TEN = np.array([float(10**power) for power in range(23)])


@dataclass(frozen=True)
class Pair:
    """A double-double value: ``high`` is the nearest float and ``low`` is the residual."""

    high: np.ndarray
    low: np.ndarray | float = 0.0

    @classmethod
    def as_written(cls, values: np.ndarray) -> "Pair":
        """Return each float's shortest round-trip decimal; ``low`` is NaN at extreme magnitudes."""
        magnitude = np.abs(values)
        magnitude[(magnitude >= 1e15) | ((magnitude < 1e-6) & (magnitude > 0))] = np.nan
        # Scale 17 significant digits into the integer part, which is enough for any float.
        scale = _POWERS_OF_TEN.take(
            np.ceil(16 - np.log10(magnitude)).astype(np.intp), mode="clip"
        )
        integer_part, fraction = _exact_product(magnitude, scale)
        integer_part = integer_part.astype(np.int64)
        last_digits = integer_part - integer_part // 100 * 100 + fraction
        residual = np.nan
        for step in (1, 10, 100):
            candidate = (np.rint(last_digits / step) * step - last_digits) / scale
            residual = np.where(magnitude + candidate == magnitude, candidate, residual)
        return cls(values, np.copysign(1, values) * residual)

    def __len__(self) -> int:
        return len(self.high)

    def __getitem__(self, indices: np.ndarray | slice) -> "Pair":
        return Pair(self.high[indices], self.low[indices])

    def __sub__(self, other: "Pair") -> "Pair":
        difference = _exact_sum(self.high, -other.high)
        return _exact_sum(difference.high, difference.low + (self.low - other.low))

    def __mul__(self, other: "Pair") -> "Pair":
        high, low = _exact_product(self.high, other.high)
        return Pair(high, low + (self.high * other.low + self.low * other.high))

    def __truediv__(self, other: "Pair") -> "Pair":
        quotient = self.high / other.high
        high, low = _exact_product(quotient, other.high)
        remainder = self.high - high - low + self.low - quotient * other.low
        return _exact_sum(quotient, remainder / other.high)

    def sums(self, start: np.ndarray, end: np.ndarray) -> tuple["Pair", float]:
        """Return the sum over each index range ``(start, end]`` and an error bound for all sums."""
        count = len(self.high)
        offset = np.ldexp(2.0, np.frexp(np.abs(self.high).max() * count)[1])
        # Quantize coarsely enough that the prefix sums have no rounding error.
        quantized = self.high + offset - offset
        prefix_sums = quantized.cumsum(), (self.high - quantized + self.low).cumsum()
        error_bound = offset * count * ((end - start).max() + 8) * 2.0**-104
        return (
            _exact_sum(*(prefix[end] - prefix[start] for prefix in prefix_sums)),
            error_bound,
        )

    def is_rounded(self, error: np.ndarray) -> np.ndarray:
        """Check that ``high`` is the nearest float to every number within ``error`` of this one."""
        return self.high + (self.low - error) == self.high + (self.low + error)


def _exact_sum(a: np.ndarray, b: np.ndarray) -> Pair:
    total = a + b
    b_virtual = total - a
    return Pair(total, (a - (total - b_virtual)) + (b - b_virtual))


def _exact_product(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    product, (a_high, a_low) = a * b, _split_high_low(a)
    b_high, b_low = (a_high, a_low) if b is a else _split_high_low(b)
    return (
        product,
        a_high * b_high - product + a_high * b_low + a_low * b_high + a_low * b_low,
    )


def _split_high_low(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = values * (2.0**27 + 1)
    high = scaled - (scaled - values)
    return high, values - high
