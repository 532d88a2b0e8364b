from hexloom.llm.frames import bounded_sample
from tests.compare import collect_rows


def test_sample_has_requested_size_regardless_of_duplicates_and_partitioning(spark):
    samples = [
        collect_rows(
            bounded_sample(
                spark.range(0, 30_000, 1, n).selectExpr("id % 9000 AS id"), 50
            )
        )
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(set(samples[0])) == 50
    assert bounded_sample(spark.range(20), 50).count() == 20
