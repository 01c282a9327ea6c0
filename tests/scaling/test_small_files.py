from playmart.sources import feeds
from tests.support import collect_sorted_rows, write_files


def test_executor_file_listing_matches_spark_file_paths(spark, tmp_path):
    names = ["a", "1/2/3/4/5/6/b", "Bjørn 100%/c+d#e", "f[1]{2}?", "no break　", "g.gz"]
    write_files(tmp_path, {name: f"{name}\n" for name in names})
    session = spark.newSession()
    session.conf.set("playmart.feeds.findHiddenFiles", "false")
    executor_listed_df, spark_listed_df = (
        feeds.read_documents(s, f"{tmp_path}/") for s in (spark, session)
    )
    assert collect_sorted_rows(executor_listed_df) == collect_sorted_rows(
        spark_listed_df
    )
    assert (
        len(spark_listed_df.inputFiles()) == len(names)
        and not executor_listed_df.inputFiles()
    )
