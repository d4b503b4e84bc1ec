"""Fast softmax exponentials. Without a SIMD ``exp`` in NumPy, these take a fifth of a small network's compute."""

import numpy as np
from numpy.lib.introspect import opt_func_info

# Powers of two up to this exponent, and large sums of them, stay well within float32 range.
LARGEST_EXPONENT = 100

# NumPy has vector instructions for ``exp`` on recent x86 processors, but not on ARM.
_HAS_VECTOR_EXP = any(
    not loop["current"].startswith("baseline")
    for loop in opt_func_info("^exp$", "float32").get("exp", {}).values()
)

# Adding this to a small integer-valued float32 moves the integer into the low mantissa bits.
_ROUNDING_BIAS = np.float32(3 * 2**22)
_MANTISSA_BITS = np.int32(23)

# Process values in blocks of this size so they stay in the CPU cache across all steps.
_BLOCK_SIZE = 2**14

# On [-0.5, 0.5], 2^x is approximately proportional to a product of two factors (x + shift)^2 + offset.
_ROOTS = np.polynomial.Chebyshev.interpolate(np.exp2, 4, (-0.5, 0.5)).roots()
_FACTORS = [
    (np.float32(-root.real), np.float32(root.imag**2))
    for root in _ROOTS
    if root.imag > 0
]


def approximate_exp2(exponents: np.ndarray) -> np.ndarray:
    """Approximate ``scaled_exp2`` in float32, with a relative error of at most 5e-6.

    Evaluates a polynomial on each exponent's fractional part, then adds the integer part to the result's exponent bits.
    """
    values = exponents.reshape(-1)
    scratch = np.empty((2, min(_BLOCK_SIZE, len(values))), np.float32)
    for start in range(0, len(values), _BLOCK_SIZE):
        block = values[start : start + _BLOCK_SIZE]
        integer_part, first_factor = scratch[:, : len(block)]
        block -= np.rint(block, out=integer_part)
        for (shift, offset), factor in zip(_FACTORS, (first_factor, block)):
            np.square(np.add(block, shift, out=factor), out=factor)
            factor += offset
        block *= first_factor
        integer_part += _ROUNDING_BIAS
        exponent_bits = integer_part.view(np.int32)
        result_bits = block.view(np.int32)
        exponent_bits <<= _MANTISSA_BITS
        result_bits += exponent_bits
    return values.reshape(exponents.shape)


def scaled_exp2(exponents: np.ndarray) -> np.ndarray:
    """Compute ``2 ** exponents`` up to a per-column scale factor. The input may be overwritten.

    If any magnitude exceeds ``LARGEST_EXPONENT``, exponents are clipped to at most that far below their column maximum.
    """
    if max(exponents.max(), -exponents.min()) > LARGEST_EXPONENT:
        exponents = (exponents - exponents.max(axis=0)).clip(-LARGEST_EXPONENT)
    if exponents.dtype == np.float32 and not _HAS_VECTOR_EXP:
        return approximate_exp2(exponents)
    exponents *= exponents.dtype.type(np.log(2))
    return np.exp(exponents, out=exponents)
