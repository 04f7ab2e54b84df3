from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tests.rows import explain_plan
from tillroll.llm import linking
from tillroll.session import settings

SMALL_SKEW_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def test_joining_aggregate_on_hot_key_uses_adaptive_skew_join(spark, as_if_large):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS bucket", "xxhash64(id) AS id"
    )
    with settings(spark, SMALL_SKEW_LIMITS):
        joined_df = df.join(
            linking.aggregate_for_skew_join(df, "bucket", F.count("*").alias("size")),
            "bucket",
        )
        assert sum(row.size for row in joined_df.collect()) == 20_000**2 + 40_000
    assert "skew=true" in explain_plan(joined_df)


def test_tiles_are_small_and_cover_all_pairs_not_already_connected(spark):
    members = spark.range(300).selectExpr("id", "7L AS bucket", "5L AS blocks")
    tiles = defaultdict(list)
    for row in linking.with_tiles(members, "id >= 100", "10").orderBy("id").collect():
        tiles[row.tile].append(row.id)
    candidate_pairs = {pair for ids in tiles.values() for pair in combinations(ids, 2)}
    assert candidate_pairs >= {
        (a, b) for a, b in combinations(range(300), 2) if a < 100
    }
    assert len(tiles) == 5 * 4 // 2 + 5 * 10 and max(map(len, tiles.values())) < 70
