"""Feature vectors against vectors put together by hand from the model table and the vocabularies."""

from __future__ import annotations

from collections import Counter

from tarmac import jobs
from tarmac.roles import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def test_assembled_vectors_need_every_numeric_but_no_label(spark, odd_dir):
    values = Counter(r["column"] if "column" in r else r[0] for r in jobs.category_vocabulary(spark, odd_dir).collect())
    expected, dropped = Counter(), 0
    for row in jobs.prepare_flights_table(spark, odd_dir).collect():
        numbers = [row[c] for c in NUMERIC_FEATURES]
        if None in numbers:
            dropped += 1
            continue
        vector = [float(n) for n in numbers]
        for column in CATEGORICAL_FEATURES:
            block = [0.0] * (values[column] - 1)
            if row[f"Ind_{column}"] < len(block):
                block[int(row[f"Ind_{column}"])] = 1.0
            vector += block
        expected[row.row_id, row.ArrDelay, tuple(vector)] += 1
    found = Counter((r.row_id, r.label, tuple(r.features)) for r in jobs.assemble_features(spark, odd_dir).collect())
    assert found == expected
    assert dropped and any(label is None for _, label, _ in found)
