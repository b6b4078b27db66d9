"""Linear algebra for a structural time series (Brodersen et al., 2015) with sparse selection of controls.

A *model* is a variance grid cell, a slab variance and a subset of controls. Given a model, the series is Gaussian.
A study is passed as its ``days`` and its concatenated, standardised ``series``: the response first, then the controls.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from liftlab.kernels.mixtures import Mixture
from liftlab.kernels.state_space import (
    NUM_GRID_CELLS,
    StateSpaceFilter,
    FilteredSeries,
    forecast_variances,
)

# Uniform prior over the variance of an included control's coefficient, relative to the noise variance.
SLAB_SCALES = (4.0, 64.0)
# Inverse-gamma prior on the noise variance.
NOISE_SHAPE = NOISE_SCALE = 0.005

# Resampling allocates a third of its budget by the posterior and the rest by tempered likelihoods. This retains
# models that fit poorly now but may improve once later controls are added.
_FIT_COUNTS = np.array([[1.0], [0.75], [0.5]])
# Number of controls to filter per batch.
_STUDIES_PER_BATCH = 64
# Approximate number of (model, day) pairs to predict per batch, sized to fit in the CPU cache.
_PREDICTIONS_PER_BATCH = 12_000
# Models whose combined probability is below this threshold are dropped.
_NEGLIGIBLE_WEIGHT = 1e-7

Columns = tuple[np.ndarray, ...]


class Study(NamedTuple):
    """Inputs to a fit: the series, the controls' ``apps`` and prior log odds, and the model limit (``room``)."""

    days: np.ndarray
    pre_days: int
    series: np.ndarray
    apps: np.ndarray
    log_odds: np.ndarray
    shape: float
    room: int


def single_products(
    days: np.ndarray, pre_days: int, series: np.ndarray, apps: np.ndarray
) -> Iterator[Columns]:
    """Yield, per control and cell, the log determinant and the inner products of response and control errors."""
    kf = StateSpaceFilter(days, pre_days)
    series = series.reshape(-1, len(days))
    for start in range(0, len(apps), _STUDIES_PER_BATCH):
        errors = kf.filter(
            np.vstack([series[:1], series[1:][start : start + _STUDIES_PER_BATCH]])
        ).errors
        sse = (errors**2).sum(axis=2)
        cross_products = (errors[:, 1:] * errors[:, :1]).sum(axis=2)
        stats = kf.log_determinant[:, None], sse[:, :1], sse[:, 1:], cross_products
        yield tuple(
            map(
                np.ravel,
                np.broadcast_arrays(apps[start : start + _STUDIES_PER_BATCH], *stats),
            )
        )


def _argsort_by_cell_and_total(cell: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return a stable argsort by cell, then float32 total. Totals are encoded as integers, which sort much faster."""
    bits = np.where(
        np.isnan(totals), np.float32("nan"), totals.astype(np.float32) + 0
    ).view(np.int32)
    sort_keys = (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64)
    order = np.sort(sort_keys << 32 | np.arange(len(cell))) & 0xFFFFFFFF
    return order[np.argsort(cell.astype(np.uint8)[order], kind="stable")]


def _resample_models(
    cell: np.ndarray,
    log_mass: np.ndarray,
    sse: np.ndarray,
    totals: np.ndarray,
    shape: float,
    max_models: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the likely models and systematically sample the rest (Fearnhead and Clifford, 2003).

    Returns the selected indices and their reweighted log masses.
    """
    log_weights = log_mass - _FIT_COUNTS * shape * np.log(NOISE_SCALE + sse / 2)
    log_weights -= log_weights.max(axis=1, keepdims=True)
    weights = np.exp(np.fmin(log_weights, 0, out=log_weights), out=log_weights)
    priority = 1 / weights.sum(axis=1) @ weights + np.finfo(float).tiny
    tail_sums = np.cumsum(np.sort(priority))[-max_models:]
    keep_prob = np.minimum(
        1, priority / (tail_sums / np.arange(1, max_models + 1)).min()
    )
    # The cell determines a prediction's variance, so this order keeps both the centre and the tails represented.
    order = _argsort_by_cell_and_total(cell, totals)
    # Reusing one offset for all controls would select the same models every time and compound their weights.
    offset = np.random.default_rng(seed % 2**64).random()
    selected = order.compress(
        np.diff(np.floor(np.cumsum(keep_prob[order]) + offset), prepend=0) > 0
    )
    return selected, log_mass[selected] - np.log(keep_prob[selected])


class _Models(NamedTuple):
    """Models stored along the last axis. The last three fields have one slot per included control, zero-padded."""

    cell: np.ndarray
    slab: np.ndarray
    # Log of prior times marginal likelihood, excluding the squared error term.
    log_mass: np.ndarray
    # Sum of squared errors, and the predicted post-period total.
    figures: np.ndarray
    # The 1-based control indices, the inverse Cholesky factor of their coefficients' precision matrix, and that factor
    # times their products with the response and with the total.
    members: np.ndarray
    root: np.ndarray
    scores: np.ndarray

    def split(
        self,
        control_idx: int,
        products: np.ndarray,
        cross_terms: np.ndarray,
        log_odds: float,
        shape: float,
        max_models: int,
        seed: int,
    ) -> _Models:
        """Branch each model on excluding or including a control, resampling if the count exceeds ``max_models``.

        ``products`` holds the control's inner products with all controls; ``cross_terms`` is used to update ``figures``.
        """
        cell_offset = self.cell * products.shape[1]
        projection = np.einsum(
            "ijm,jm->im", self.root, products.take(cell_offset + self.members)
        )
        precision = (
            products.take(cell_offset + control_idx)
            - np.einsum("im,im->m", projection, projection)
            + 1 / self.slab
        )
        pivot = 1 / np.sqrt(precision)
        score = (
            cross_terms.T.take(self.cell, axis=1)
            - np.einsum("im,ifm->fm", projection, self.scores)
        ) * pivot
        root_row = np.einsum("im,ijm->jm", projection, self.root) * -pivot
        log_mass = np.concatenate(
            [
                self.log_mass,
                self.log_mass + log_odds - np.log(self.slab * precision) / 2,
            ]
        )
        stats = np.concatenate([self.figures, self.figures - score[0] * score], axis=1)

        selected = np.arange(len(log_mass))
        num_models = len(self.cell)
        if len(selected) > max_models:
            selected, log_mass = _resample_models(
                np.tile(self.cell, 2), log_mass, *stats, shape, max_models, seed
            )
            stats = stats.take(selected, axis=1)
        with_control = np.flatnonzero(selected >= num_models)
        parent = selected % num_models
        source = parent[with_control]
        width = len(self.members)
        slot = (self.members > 0).sum(axis=0)[source]
        num_slots = max(width, slot.max(initial=0) + 1)
        padded = (
            _zero_pad(self.members, num_slots),
            _zero_pad(self.root, num_slots, num_slots),
            _zero_pad(self.scores, num_slots),
        )
        members, root, scores = (array.take(parent, axis=-1) for array in padded)
        root.reshape(-1)[
            (slot * num_slots + np.arange(width)[:, None]) * len(selected)
            + with_control
        ] = root_row.take(source, axis=1)
        members[slot, with_control], root[slot, slot, with_control] = (
            control_idx,
            pivot[source],
        )
        scores[slot, 0, with_control], scores[slot, 1, with_control] = score.take(
            source, axis=1
        )
        return _Models(
            self.cell[parent], self.slab[parent], log_mass, stats, members, root, scores
        )


def _zero_pad(array: np.ndarray, *lengths: int) -> np.ndarray:
    """Zero-pad the leading axes of ``array`` to ``lengths``."""
    if len(array) == lengths[0]:
        return array
    padded = np.zeros(lengths + array.shape[len(lengths) :], array.dtype)
    padded[tuple(map(slice, array.shape))] = array
    return padded


def _log_weights(
    log_mass: np.ndarray, sse: np.ndarray, shape: float | np.ndarray
) -> np.ndarray:
    """Return each model's unnormalised log posterior, or ``-inf`` for models that overflow."""
    log_weights = log_mass - shape * np.log(NOISE_SCALE + sse / 2)
    return np.where(np.isfinite(log_weights), log_weights, -np.inf)


def _select_likely_models(
    log_weights: np.ndarray, num_models: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices and probabilities of the non-negligible models, given a row of log weights per study.

    Rows are padded with their best model at probability 0. Probabilities are NaN for a study whose models all overflow.
    """
    weights = np.exp(log_weights - log_weights.max(axis=1, keepdims=True))
    is_likely = weights * num_models >= _NEGLIGIBLE_WEIGHT
    counts = is_likely.sum(axis=1, keepdims=True)
    is_filled = np.arange(max(counts.max(), 1)) < counts
    indices = (
        log_weights.argmax(axis=1) + log_weights.shape[1] * np.arange(len(log_weights))
    )[:, None].repeat(is_filled.shape[1], axis=1)
    indices[is_filled] = np.flatnonzero(is_likely)
    weights = weights.take(indices) * is_filled
    return indices, weights / weights.sum(axis=1, keepdims=True)


class _Posterior(NamedTuple):
    """Filters, filtered series and likely models for a batch of studies. The last two axes are (study, model)."""

    components: list[StateSpaceFilter]
    filtered: list[FilteredSeries]
    weights: np.ndarray
    cell: np.ndarray
    squares: np.ndarray
    # Inclusion probability and mean slope, indexed by (control, study).
    usage: Columns
    # Computes each control's slope in each model. Only needed when a control has missing post-period values.
    slopes: Callable[[], np.ndarray]
    # Maps residuals indexed by (target, series, study, cell) to the targets' centres and the variance from the slopes.
    forecast: Callable[[np.ndarray], Columns]

    def results(self, rows: np.ndarray, *extra_columns: np.ndarray) -> Columns:
        """Return ``rows``, each control's inclusion probability and mean slope, and ``extra_columns`` for valid fits."""
        inclusion, slope = (array.T for array in self.usage)
        return tuple(
            column[~np.isnan(self.weights[:, 0])]
            for column in (rows, np.minimum(inclusion, 1), slope, *extra_columns)
        )


class Split(NamedTuple):
    """A study's filter, filtered series and the models that remain after branching on every control."""

    components: StateSpaceFilter
    filtered: FilteredSeries
    # One row per model.
    members: np.ndarray
    models: _Models
    log_mass: np.ndarray
    squares: np.ndarray

    def posterior(self, shape: float) -> _Posterior:
        """Compute the posterior over the models."""
        selected, weights = _select_likely_models(
            _log_weights(self.log_mass, self.squares, shape)[None], len(self.squares)
        )
        models = _Models(*(array.take(selected, axis=-1) for array in self.models))
        slot_slopes = np.einsum("ijsm,ism->jsm", models.root, models.scores[:, 0])
        is_included, slopes = np.zeros((2, len(self.filtered.doubts), *selected.shape))
        np.put_along_axis(is_included, models.members, 1, axis=0)
        np.put_along_axis(slopes, models.members, slot_slopes, axis=0)

        def forecast(residuals: np.ndarray) -> Columns:
            residuals = residuals.reshape(len(residuals), -1)
            control_residuals = residuals.take(
                models.members * NUM_GRID_CELLS + models.cell, axis=1
            )
            leverage = np.einsum("ijsm,tjsm->tism", models.root, control_residuals)
            centre = np.einsum(
                "jsm,tjsm->tsm", slot_slopes, control_residuals
            ) - residuals.take(models.cell, axis=1)
            return centre, np.einsum("tism,tism->tsm", leverage, leverage)

        control_stats = np.vecdot(is_included[1:], weights), np.vecdot(
            slopes[1:], weights
        )
        posterior_fields = (
            weights,
            models.cell,
            models.figures[0],
            control_stats,
            lambda: slopes[1:],
        )
        return _Posterior(
            [self.components], [self.filtered], *posterior_fields, forecast
        )


def expand_models(
    days: np.ndarray,
    pre_days: int,
    series: np.ndarray,
    apps: np.ndarray,
    log_odds: np.ndarray,
    shape: float,
    room: int,
) -> Iterator[Split]:
    """Expand the model grid by branching on each control in turn. Yields nothing if every model overflows."""
    kf = StateSpaceFilter(days, pre_days)
    filtered = kf.filter(series.reshape(-1, len(days)))
    products = filtered.errors @ filtered.errors.mT
    cross_terms = np.stack([products[:, 0], -filtered.surprises.sum(axis=2)], axis=2)
    cell = np.tile(np.arange(len(products)), len(SLAB_SCALES))
    slab = np.repeat(SLAB_SCALES, len(products))
    empty_slots = (
        np.zeros((1, len(cell)), np.int32),
        np.zeros((1, 1, len(cell))),
        np.zeros((1, 2, len(cell))),
    )
    models = _Models(
        cell, slab, -kf.log_determinant[cell] / 2, cross_terms[cell, 0].T, *empty_slots
    )
    for control_idx, (app, control_log_odds) in enumerate(
        zip(apps.tolist(), log_odds), 1
    ):
        models = models.split(
            control_idx,
            products[:, control_idx],
            cross_terms[:, control_idx],
            control_log_odds,
            shape,
            room,
            app,
        )
    if (
        _log_weights(models.log_mass, models.figures[0], shape).max(initial=-np.inf)
        > -np.inf
    ):
        yield Split(
            kf, filtered, models.members.T, models, models.log_mass, models.figures[0]
        )


def _compute_inclusion_and_slopes(
    weights: np.ndarray, sweeps: Sequence[Columns]
) -> Columns:
    """Compute each control's inclusion probability and mean slope from the ``weights`` of all subsets.

    Each slope is linear in the slopes of later controls. The sweeps can therefore be undone in reverse order by
    summing the two halves each one produced, without computing per-model slopes.
    """
    inclusion = np.zeros((len(sweeps), len(weights)))
    slopes = np.zeros((0, *weights.shape))
    for control_idx, (factors, _) in reversed([*enumerate(sweeps)]):
        num_subsets = 2**control_idx
        included_weights = weights[:, num_subsets:]
        later_slopes = slopes[:, :, num_subsets:]
        slope = np.where(
            included_weights > 0,
            factors[-1] * included_weights
            - np.einsum("jsam,jsam->sam", factors[:-1], later_slopes),
            0,
        )
        inclusion[control_idx] = included_weights.sum(axis=(1, 2))
        weights = weights[:, :num_subsets] + included_weights
        slopes = np.concatenate(
            [slope[None], slopes[:, :, :num_subsets] + later_slopes]
        )
    return inclusion, slopes.sum(axis=(2, 3))


def _back_substitute_slopes(
    places: np.ndarray, sweeps: Sequence[Columns]
) -> np.ndarray:
    """Compute each control's slope by back substitution for the models at the flat indices ``places``."""
    slopes = np.zeros(
        (len(sweeps), len(places), NUM_GRID_CELLS * len(SLAB_SCALES) << len(sweeps))
    )
    for control_idx, (factors, _) in reversed([*enumerate(sweeps)]):
        with_control = slopes.reshape(*slopes.shape[:2], -1, 2, *factors.shape[2:])[
            :, :, :, 1
        ]
        with_control[control_idx] = factors[-1][:, None] - np.einsum(
            "jsam,jsbam->sbam", factors[:-1], with_control[control_idx + 1 :]
        )
    return slopes.reshape(len(sweeps), -1).take(places, axis=1)


def _enumerate_all_subsets(studies: Sequence[Study]) -> _Posterior:
    """Compute the same posterior as :func:`expand_models` for a batch of studies by enumerating all control subsets.

    The studies must have the same number of controls, few enough that no model is dropped before the last control.
    Each control doubles the models and is swept out of the new half's Gram matrix (Goodnight, 1979). A model's index
    therefore encodes its subset, slab and cell, and no per-model Cholesky factor is needed.
    """
    filters = [StateSpaceFilter(study.days, study.pre_days) for study in studies]
    filtered = [
        kf.filter(study.series.reshape(-1, len(study.days)))
        for kf, study in zip(filters, studies)
    ]
    num_controls = len(studies[0].apps)
    slab = np.repeat(SLAB_SCALES, NUM_GRID_CELLS)
    sweeps = []
    products = np.stack(
        [
            np.einsum("cid,cjd->ijc", result.errors, result.errors)
            for result in filtered
        ],
        axis=2,
    )
    # Axes: (unswept series, unswept series, study, control subset, slab and cell). The response series comes last.
    gram = np.tile(np.roll(products, -1, axis=(0, 1)), len(SLAB_SCALES))[..., None, :]
    log_mass = np.tile([[kf.log_determinant] for kf in filters], len(SLAB_SCALES)) / -2
    for control_idx, log_odds in enumerate(
        np.array([study.log_odds for study in studies]).T[..., None, None]
    ):
        precision, column, submatrix = gram[0, 0] + 1 / slab, gram[1:, :1], gram[1:, 1:]
        factors = gram[0, 1:] / precision
        gram = np.concatenate([submatrix, submatrix - column * factors], axis=3)
        log_mass = np.concatenate(
            [log_mass, log_mass + log_odds - np.log(slab * precision) / 2], axis=1
        )
        sweeps.append((factors, precision))

    def forecast(places: np.ndarray, residuals: np.ndarray) -> Columns:
        unswept = np.tile(
            residuals[:, [*range(1, num_controls + 1), 0], :, None], len(SLAB_SCALES)
        )
        slope_var = np.zeros_like(unswept[:, 0])
        for factors, precision in sweeps:
            slope_var = np.concatenate(
                [slope_var, slope_var + unswept[:, 0] ** 2 / precision], axis=2
            )
            unswept = np.concatenate(
                [unswept[:, 1:], unswept[:, 1:] - unswept[:, :1] * factors], axis=3
            )
        return -unswept.reshape(len(unswept), -1).take(
            places, axis=1
        ), slope_var.reshape(len(unswept), -1).take(places, axis=1)

    log_mass = log_mass.reshape(len(studies), -1)
    sse = gram.reshape(len(studies), -1)
    cell = np.arange(sse.shape[1]) % NUM_GRID_CELLS
    num_models = np.full((len(studies), 1), sse.shape[1])
    if num_controls and sse.shape[1] > studies[0].room:
        residuals = np.stack(
            [result.surprises.sum(axis=2).T for result in filtered], axis=1
        )
        [totals], _ = forecast(np.arange(sse.size).reshape(sse.shape), residuals[None])
        for i, (*_, apps, _, shape, max_models) in enumerate(studies):
            selected, selected_log_mass = _resample_models(
                cell, log_mass[i], sse[i], totals[i], shape, max_models, int(apps[-1])
            )
            log_mass[i], num_models[i] = -np.inf, len(selected)
            log_mass[i, selected] = selected_log_mass
    places, weights = _select_likely_models(
        _log_weights(log_mass, sse, np.array([[study.shape] for study in studies])),
        num_models,
    )
    dense_weights = np.bincount(places.ravel(), weights.ravel(), sse.size).reshape(
        len(studies), -1, len(slab)
    )
    cell = np.tile(cell, len(studies)).take(places)
    posterior_fields = (
        weights,
        cell,
        sse.take(places),
        _compute_inclusion_and_slopes(dense_weights, sweeps),
        partial(_back_substitute_slopes, places, sweeps),
    )
    return _Posterior(filters, filtered, *posterior_fields, partial(forecast, places))


def _fit_studies(
    studies: Sequence[Study], targets: Sequence[int]
) -> Iterator[tuple[np.ndarray, _Posterior]]:
    """Yield study indices and posteriors. Small studies with equal control and target counts are batched together."""
    groups = defaultdict(list)
    for row, study in enumerate(studies):
        num_models = NUM_GRID_CELLS * len(SLAB_SCALES) << len(study.apps)
        if num_models <= 2 * study.room:
            groups[num_models, targets[row], study.room].append(row)
        else:
            yield from (
                (np.array([row]), split.posterior(study.shape))
                for split in expand_models(*study)
            )
    for (num_models, num_targets, _), rows in groups.items():
        batch_size = 1 + _PREDICTIONS_PER_BATCH // (
            num_models * num_targets + max(len(studies[row].series) for row in rows)
        )
        for batch in (
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ):
            yield np.array(batch), _enumerate_all_subsets(
                [studies[row] for row in batch]
            )


def weigh_controls(*study: Sequence) -> Iterator[Columns]:
    """Yield row indices and each control's inclusion probability and mean slope, given the :class:`Study` columns."""
    studies = [*map(Study, *study)]
    for rows, posterior in _fit_studies(studies, [1] * len(studies)):
        yield posterior.results(rows)


def _select_target_values(daily_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.concatenate([daily_values.T, daily_values.T.cumsum(axis=0)])[targets]


def predict_targets(
    targets: Sequence[np.ndarray],
    observed: Sequence[float],
    *study: Sequence,
    alpha: float,
) -> Iterator[Columns]:
    """Yield the output of :func:`weigh_controls` plus each target's mean and interval, and a tail probability.

    ``targets`` holds 0-based indices into the post-period days followed by their cumulative sums. ``observed`` is the
    actual value of the last target, for which the smaller tail probability is computed.
    """
    studies = [*map(Study, *study)]
    observed = np.array(observed, float)
    for rows, posterior in _fit_studies(studies, [*map(len, targets)]):
        batch_targets, shape = np.array([targets[row] for row in rows]), np.array(
            [[studies[row].shape] for row in rows]
        )
        residuals = np.stack(
            [
                _select_target_values(result.surprises, idx)
                for result, idx in zip(posterior.filtered, batch_targets)
            ],
            axis=2,
        )
        imputation_var = np.stack(
            [
                _select_target_values(result.doubts[1:], idx)
                for result, idx in zip(posterior.filtered, batch_targets)
            ],
            axis=2,
        )
        # The imputation variance of a control that no model includes may have overflowed.
        imputation_var = np.where(posterior.usage[0] > 0, imputation_var, 0)
        squared_slopes = posterior.slopes() ** 2 if imputation_var.any() else None
        variances = (
            forecast_variances(posterior.components, batch_targets)
            .swapaxes(0, 1)
            .reshape(len(imputation_var), -1)
        )
        noise_var = (NOISE_SCALE + posterior.squares / 2) / shape
        cells = posterior.cell + NUM_GRID_CELLS * np.arange(len(rows))[:, None]
        chunk_size, intervals = 1 + _PREDICTIONS_PER_BATCH // noise_var.size, []
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(imputation_var), chunk_size)
        ):
            centre, slope_var = posterior.forecast(residuals[chunk])
            variance = noise_var * (variances[chunk].take(cells, axis=1) + slope_var)
            if imputation_var[chunk].any():
                variance += np.einsum(
                    "tjs,jsm->tsm", imputation_var[chunk], squared_slopes
                )
            weights, dof = (
                np.tile(x, (len(centre), 1)) if len(x) > 1 else x
                for x in (posterior.weights, 2 * shape)
            )
            mixture = Mixture(
                weights, np.concatenate(centre), np.sqrt(np.concatenate(variance)), dof
            )
            intervals.append([*mixture.interval(alpha).values()])
        tail_prob = Mixture(*(array[-len(rows) :] for array in mixture)).smaller_tail(
            observed[rows]
        )
        yield posterior.results(
            rows, *np.hstack(intervals).reshape(3, -1, len(rows)).mT, tail_prob
        )
