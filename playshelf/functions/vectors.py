"""Helpers for short fixed-size vectors: arithmetic unrolled for codegen, NumPy conversion and quantization."""

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, sqrt, try_divide


def dot(left: Column, right: Column, size: int) -> Column:
    return reduce(add, (left[i] * right[i] for i in range(size)))


def length(vector: Column, size: int) -> Column:
    return sqrt(dot(vector, vector, size))


def l2_normalise(vector: Column, size: int) -> Column:
    """Scale the vector to unit length. A zero vector is returned unchanged."""
    norm = length(vector, size)
    return array(
        *(coalesce(try_divide(vector[i], norm), lit(0.0)) for i in range(size))
    )


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def quantized_dtype(size: int) -> np.dtype:
    """Return the dtype of a quantized vector: 56-bit integer mantissas with a shared exponent."""
    return np.dtype([("digits", "u1", (size, 7)), ("exponent", "<i2", (1,))])


def quantize_vectors(matrix: np.ndarray) -> np.ndarray:
    """Quantize each row to `quantized_dtype`. The error is at most 1/8 ULP of the row's largest absolute value."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    if not np.isfinite(max_abs).all():
        raise ValueError("vectors must be finite")
    exponent = np.frexp(max_abs)[1] - 55
    mantissas = np.rint(np.ldexp(matrix, -exponent)).astype("<i8", order="C")
    quantized = np.empty(len(matrix), quantized_dtype(matrix.shape[1]))
    quantized["digits"], quantized["exponent"] = (
        mantissas[:, :, None].view(np.uint8)[:, :, :7],
        exponent,
    )
    return quantized


def dequantize_vectors(quantized: np.ndarray) -> np.ndarray:
    padded = np.zeros((*quantized["digits"].shape[:2], 8), np.uint8)
    padded[:, :, 1:] = quantized["digits"]
    return np.ldexp(padded.view("<i8")[:, :, 0] / 256, quantized["exponent"])
