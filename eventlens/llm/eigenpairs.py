"""Largest eigenpairs of a symmetric matrix that is only known by its products.

Block Jacobi-Davidson: the wanted pairs are read off a small search space
(Rayleigh-Ritz). For each pair whose residual is still too large, a correction
is found by a few MINRES steps on the matrix with all wanted pairs projected
out, and widens the search space. Pairs are locked once their residual is at
rounding level. The equations of all pairs advance together, so a product with
a block of vectors serves them all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: MINRES steps for one correction. Few are best where a product means a pass over much data.
INNER_STEPS = 2
#: Columns of the search space, per wanted pair, at which it is cut back to its best part.
SPACE = 16


def _orthonormal(block: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """A basis of what ``block`` adds to the space of ``others``, which are orthonormal."""
    fixed = np.hstack(others) if others else block[:, :0]
    for _ in range(3):
        block = block - fixed @ (fixed.T @ block)
        length = np.linalg.norm(block, axis=0)
        block = block[:, length > 0] / length[length > 0]
        basis, triangle = np.linalg.qr(block)
        block = basis[:, np.abs(np.diag(triangle)) > 1e-10]
    return block


def _corrections(product: Callable, values: np.ndarray, residuals: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """Approximate solutions of (A - value) t = -residual, with ``fixed`` projected out, one column for each pair.

    MINRES takes the shortest residual over the space that repeated products
    span. That space stays small here, so its basis is kept and the least
    squares problem is solved directly.
    """

    def projected(block: np.ndarray) -> np.ndarray:
        block = block - fixed @ (fixed.T @ block)
        return block - fixed @ (fixed.T @ block)

    right = -projected(residuals)
    size = np.linalg.norm(right, axis=0)
    now = right / np.where(size > 0, size, 1)
    steps = [now]
    ratios = np.zeros((len(values), INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        now = projected(product(now)) - now * values
        for _ in range(2):
            for i, earlier in enumerate(steps):
                part = (earlier * now).sum(axis=0)
                ratios[:, i, step] += part
                now = now - earlier * part
        length = np.linalg.norm(now, axis=0)
        ratios[:, step + 1, step] = length
        now = now / np.where(length > 0, length, 1)
        steps.append(now)
    found = np.zeros_like(residuals)
    for i in range(len(values)):
        target = np.zeros(INNER_STEPS + 1)
        target[0] = size[i]
        weights = np.linalg.lstsq(ratios[i], target, rcond=None)[0]
        found[:, i] = sum(w * s[:, i] for w, s in zip(weights, steps))
    return found


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the symmetric matrix of ``size`` rows, without
    negative eigenvalues, with a block of columns.
    """
    count = min(count, size)
    locked, values = np.empty((size, 0)), np.empty(0)
    space = _orthonormal(np.random.default_rng(7).standard_normal((size, min(size, 2 * count))))
    images = product(space)
    while True:
        small = space.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = count - len(values)
        residuals = images[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        norms = np.linalg.norm(residuals, axis=0)
        largest = max([*values[:1], *ritz[:1], 0.0])
        # A search space that is the whole space leaves nothing to correct.
        done = (norms <= 8 * size**0.5 * np.finfo(float).eps * largest) | (space.shape[1] + len(values) == size)
        ready = wanted if done.all() else int(np.argmin(done))
        locked, values = np.hstack([locked, space[:, :ready]]), np.append(values, ritz[:ready])
        if len(values) == count:
            return values, locked
        space, images, ritz = space[:, ready:], images[:, ready:], ritz[ready:]
        wanted -= ready
        if space.shape[1] > SPACE * count:
            space, images = space[:, : 3 * count], images[:, : 3 * count]
        open_ = np.flatnonzero(~done[ready:])
        new = _corrections(product, ritz[open_], residuals[:, ready:][:, open_], np.hstack([locked, space[:, :wanted]]))
        new = _orthonormal(new, locked, space)
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(len(values)).standard_normal((size, 1)), locked, space)
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])
