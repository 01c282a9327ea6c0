from playmart.schema import Table, fields
from tests.support import collect_sorted_rows


def test_load_name_is_derived_without_regex(spark, warehouse):
    table = Table("numbers", fields(id="bigint"))
    for i, load_name in enumerate(["rows", "day-1.waiting", "day-1.waiting"]):
        warehouse.append(table, spark.range(i, i + 1), load_name)
    df = warehouse._with_loads(table, warehouse.loads(table))
    assert collect_sorted_rows(df) == [(0, "rows"), (2, "day-1.waiting")]
    assert "regexp" not in df._jdf.queryExecution().optimizedPlan().toString()
