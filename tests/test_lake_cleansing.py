import pytest

from fleetyard.plans.lake import cleanse_lake


def test_every_table_is_cleansed_by_its_own_rules(spark, scratch):
    # Addresses made up for this test.
    people = [(1, "a@example.com", "2026-03-01"), (1, "a@example.com", "2026-03-02"), (1, "b@example.com", "2026-03-02"),
              (2, "no address", "2026-03-01"), (None, None, "2026-03-01")]
    trucks = [(7, "x", "2026-03-01"), (7, "y", "2026-03-01")]
    for path, rows in (("crm/people", people), ("ops/trucks", trucks)):
        spark.createDataFrame(rows, "id int, mail string, day string").write.partitionBy("day").parquet(f"{scratch}/raw/{path}")
    rules = spark.createDataFrame(
        [("crm", "people", "id", "pk"), ("crm", "people", "mail", "email"), ("crm", "people", "mail", "email"),
         ("crm", "people", "gone", "pk"), ("ops", "absent", "id", "pk")],
        "schema_name string, table_name string, column_name string, type string")
    for _ in range(2):  # a second run finds and leaves the same
        counts = {tuple(r)[:2]: tuple(r)[2:] for r in cleanse_lake(spark, f"{scratch}/raw", rules, f"{scratch}/out").collect()}
        assert counts == {("crm", "people"): (5, 1, 1, 1, 1, 0, 1, 1), ("ops", "trucks"): (2, 0, 0, 0, 0, 0, 2, 2)}
        assert [r["mail"] for r in spark.read.parquet(f"{scratch}/out/crm/people/clean").collect()] == ["b@example.com"]
        assert spark.read.parquet(f"{scratch}/out/crm/people/quarantine").count() == 2


def test_blank_table_and_failing_table_leave_the_others_alone(spark, scratch):
    for name, rows in (("blank", [("", "2026-03-01"), (None, "2026-03-02")]), ("full", [("x", "2026-03-01")])):
        spark.createDataFrame(rows, "a string, day string").write.partitionBy("day").parquet(f"{scratch}/raw/ops/{name}")
    rules = spark.createDataFrame([], "schema_name string, table_name string, column_name string, type string")
    for _ in range(2):
        counts = {r["table_name"]: (r["input_rows"], r["blank_rows"], r["clean_rows"]) for r in cleanse_lake(spark, f"{scratch}/raw", rules, f"{scratch}/out").collect()}
        assert counts == {"blank": (2, 2, 0), "full": (1, 0, 1)}
        assert spark.read.parquet(f"{scratch}/out/ops/full/metrics").count() == 1
    spark.range(1).write.parquet(f"{scratch}/raw/ops/a_broken/day=2026-03-01")
    spark.createDataFrame([("text",)], "id string").write.parquet(f"{scratch}/raw/ops/a_broken/day=2026-03-02")  # types that don't merge
    with pytest.raises(ExceptionGroup):
        cleanse_lake(spark, f"{scratch}/raw", rules, f"{scratch}/again")
    assert spark.read.parquet(f"{scratch}/again/ops/full/clean").count() == 1
