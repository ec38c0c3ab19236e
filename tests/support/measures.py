"""Evaluation metrics for predicted labels."""

import math
from collections import Counter
from collections.abc import Hashable, Iterable

from tests.support.comparing import fetch_sql_rows


def mutual_information(pairs: Iterable[tuple[Hashable, Hashable]]) -> float:
    """Compute the mutual information of paired observations, in nats."""
    joint_counts = Counter(pairs)
    x_counts, y_counts = (Counter(values) for values in zip(*joint_counts.elements()))
    total = joint_counts.total()
    ratios = (
        (n, n * total / (x_counts[x] * y_counts[y]))
        for (x, y), n in joint_counts.items()
    )
    return sum(n * math.log(ratio) for n, ratio in ratios) / total


def assert_plausible_languages(
    predictions: Iterable[tuple[str | None, str]], data_dir: str
) -> None:
    """Assert that Arabic script is detected and most predictions match a label of the comment."""
    with_letters = (
        (text, [c for c in text or "" if c.isalpha()], code)
        for text, code in predictions
    )
    eligible = [
        (text, min(letters), code)
        for text, letters, code in with_letters
        if len(letters) >= 10
    ]
    arabic_predictions = [
        code for _, min_letter, code in eligible if min_letter >= "\u0600"
    ]
    assert arabic_predictions.count("ar") >= 0.95 * len(arabic_predictions) > 0

    labels_sql = "SELECT commentaire, list(langue) FROM enriched_reviews WHERE langue <> 'unknown'"
    labels_by_text = dict(
        fetch_sql_rows(f"{labels_sql} GROUP BY commentaire", data_dir)
    )
    matches = [
        code in labels_by_text[text]
        for text, _, code in eligible
        if text in labels_by_text
    ]
    assert sum(matches) >= 0.9 * len(matches) > 0
