"""The digamma function for NumPy arrays.

psi(x) = psi(x + 10) - sum_{k<10} 1/(x + k), and for y >= 10 the asymptotic series
ln y - 1/(2y) - 1/(12y^2) + 1/(120y^4) - 1/(252y^6) + 1/(240y^8) - 1/(132y^10).
"""

from __future__ import annotations

import numpy as np

_SHIFT = 10


def digamma(x) -> np.ndarray:
    x = np.asarray(x, dtype=np.float64)
    shift = np.zeros_like(x)
    for k in range(_SHIFT):
        shift -= 1.0 / (x + k)
    y = x + _SHIFT
    y2 = y * y
    return (np.log(y) - 0.5 / y - 1.0 / (12 * y2) + 1.0 / (120 * y2 ** 2) - 1.0 / (252 * y2 ** 3)
            + 1.0 / (240 * y2 ** 4) - 1.0 / (132 * y2 ** 5) + shift)
