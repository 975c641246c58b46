"""Brute-force reference implementations that operate on lists of dicts."""

import re
import statistics
from collections import Counter

import numpy as np


def known(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def mode(rows, column):
    return min(statistics.multimode(known(rows, column)))


def auc(labels, scores):
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    pair_scores = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    return statistics.fmean(pair_scores) if pair_scores else None


def title(name, normalized):
    if name is None:
        return None
    rules = [
        (r"(Mme|Ms|Countess|Lady)\.", "Mrs."),
        (r"Mlle\.", "Miss."),
        (r"(Don|Major|Sir|Col|Capt)\.", "Mr."),
    ]
    rewrites = [
        re.sub(pattern, replacement, name)
        for pattern, replacement in rules
        if re.search(pattern, name)
    ]
    text = rewrites[0] if normalized and rewrites else name
    matches = re.findall(r"(?:Mr|Mrs|Miss|Master|Dr|Rev)\.", text)
    return matches[0] if matches else "No-Title" + "." * normalized


def fit_age_estimator(train):
    """Fit ridge regression for age by augmented least squares, with one design row per passenger."""
    levels = {factor: sorted(set(known(train, factor))) for factor in ("pclass", "sex")}

    def build_design_row(row):
        blocks = (
            [row[f] == v for v in vs] + [row[f] not in vs] for f, vs in levels.items()
        )
        return np.array([1, *(flag for block in blocks for flag in block)], float)

    x = np.array([build_design_row(row) for row in train if row["age"] is not None])
    y = np.array(known(train, "age"))
    x[:, 1:] *= x[:, 1:].var(axis=0) > 0
    penalty = np.diag(np.sqrt(len(y) * 0.3 / y.std() * x.var(axis=0)))
    weights = np.linalg.lstsq(
        np.vstack([x, penalty]), np.r_[y, np.zeros(len(penalty))]
    )[0]
    return lambda row: float(build_design_row(row) @ weights)


def filled(train, rows, study):
    """Impute nulls and add `title` and `accompanied`; `study` selects study or batch job rules."""
    estimate_age = fit_age_estimator(train)
    fare = mode(train, "fare") if study else statistics.fmean(known(train, "fare"))
    port = mode(train, "embarked")

    def preprocess_row(row):
        fill_values = {"fare": fare, "embarked": port, "age": estimate_age(row)}
        family_counts = (row["sibsp"], row["parch"])
        accompanied = (
            (0 if study else None)
            if None in family_counts
            else int(sum(family_counts) >= 1)
        )
        derived = {
            "accompanied": accompanied,
            "title": title(row["full_name"], normalized=study),
        }
        return (
            row
            | derived
            | {name: value for name, value in fill_values.items() if row[name] is None}
        )

    return list(map(preprocess_row, rows))


def vectors(train, rows, study):
    """Return (passenger_id, one-hot bit string, age_z, fare_z) for each row."""
    imputed_train = filled(train, train, study)
    if study:
        categorical_cols = ("title", "accompanied", "embarked", "pclass", "sex")
    else:
        categorical_cols = ("pclass", "sex", "embarked", "accompanied", "title")
    counts = {
        column: Counter(known(imputed_train, column)) for column in categorical_cols
    }
    numeric_values = {
        column: np.array(known(imputed_train, column)) for column in ("age", "fare")
    }

    def one_hot_encode(column, value):
        if study:
            return [value == level for level in sorted(counts[column])]
        if column == "accompanied":
            return [value == 0, value == 1]
        levels = sorted(
            counts[column], key=lambda level: (-counts[column][level], str(level))
        )
        return [value == level for level in levels] + [value not in levels]

    return [
        (
            row["passenger_id"],
            "".join(
                str(int(flag))
                for column in categorical_cols
                for flag in one_hot_encode(column, row[column])
            ),
            *(
                (row[c] - x.mean()) / x.std(ddof=0 if study else 1)
                for c, x in numeric_values.items()
            ),
        )
        for row in filled(train, rows, study)
    ]


def stratified_folds(rows, n_folds=5):
    """Return (training rows, validation rows) for each fold, stratified by `survived`."""
    fold_by_id = {}
    for label in (0, 1):
        ids = sorted(row["passenger_id"] for row in rows if row["survived"] == label)
        for fold, ids_in_fold in enumerate(np.array_split(ids, n_folds)):
            fold_by_id |= dict.fromkeys(ids_in_fold.tolist(), fold)
    return [
        (
            [row for row in rows if fold_by_id[row["passenger_id"]] != fold],
            [row for row in rows if fold_by_id[row["passenger_id"]] == fold],
        )
        for fold in range(n_folds)
    ]


def iterative_fill(values, n_train, n_targets, n_iterations=10):
    """Iteratively impute NaNs in the first `n_targets` columns, fitting on the first `n_train` rows."""
    values = np.array(values, float)
    was_null = np.isnan(values)
    is_train = np.arange(len(values)) < n_train
    values = np.where(was_null, np.nanmean(values[is_train], axis=0), values)
    for _ in range(n_iterations):
        for col_idx in range(n_targets):
            predictors = np.delete(values, col_idx, axis=1)
            fit_mask = is_train & ~was_null[:, col_idx]
            x = predictors - predictors[fit_mask].mean(axis=0)
            y = values[fit_mask, col_idx]
            coefficients = np.linalg.lstsq(x[fit_mask], y - y.mean(), rcond=1e-9)[0]
            values[was_null[:, col_idx], col_idx] = (y.mean() + x @ coefficients)[
                was_null[:, col_idx]
            ]
    return values.tolist()
