from collections import Counter

from holdfast.llm.tables import balanced_sample


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "CASE WHEN id < 5 THEN 'rare' WHEN id < 900 THEN 'usual' WHEN id < 8900 THEN 'common' END AS kind",
        "least(id, 6000) AS key",
    )
    sample = balanced_sample(df, "kind", "key", size=300, max_strata=5).collect()
    counts = Counter(row.kind for row in sample)
    assert len(set(sample)) == len(sample) <= 300
    assert (
        counts["rare"] == 5
        and 60 < counts["usual"] < 140
        and 60 < counts["common"] < 140
        and None not in counts
    )
    assert (
        balanced_sample(
            df.repartition(3), "kind", "key", size=300, max_strata=5
        ).collect()
        == sample
    )
