import re

from playmart.plans.etl.staging import EVENT_FEED
from playmart.sources import feeds
from tests.support import make_log_records, make_play, write_files


def test_conversion_codegen_stays_below_jit_method_size_limit(spark, capsys):
    EVENT_FEED.convert(make_log_records(spark, [make_play()])).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_log_files_are_packed_into_few_partitions_per_core(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("playmart.feeds.findHiddenFiles", "false")
    write_files(tmp_path, {f"{n}.json": "{}\n" for n in range(10 * cores)})
    monkeypatch.setattr(feeds, "estimated_bytes", lambda _: 10 * cores * 2 * 2**20)
    lines_df = feeds.read_lines(session, f"{tmp_path}/")
    assert lines_df.count() == 10 * cores
    assert lines_df.rdd.getNumPartitions() == 3 * cores
