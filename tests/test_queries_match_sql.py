"""Test every query with a fully specified result against its DuckDB SQL on three datasets."""

import pytest

from playmart import sql_specs
from playmart.plans.affinity import queries as affinity
from playmart.plans.behaviour import queries as behaviour
from playmart.plans.etl import queries as etl
from playmart.plans.quality import queries as quality
from playmart.plans.reports import queries as reports
from playmart.plans.steps import expected as step_sql
from playmart.plans.steps import queries as steps
from playmart.plans.upkeep import queries as upkeep
from playmart.streaming import queries as streaming
from tests.support import assert_matches_sql, public_functions

pytestmark = pytest.mark.usefixtures("side_by_side")

# Queries whose SQL statement is named after their output table.
RELATIONS = {
    "build_star": "star_measures",
    "build_songplays": "star_songplays",
    "build_users": "star_users",
    "build_songs": "star_songs",
    "build_artists": "star_artists",
    "build_times": "star_times",
    "stream_songplays": "star_songplays",
    "stream_etl": "warehouse_measures",
}

# All other public functions in the query modules need reference SQL, or this module fails to import.
QUERIES_WITHOUT_SQL = {
    # Helpers.
    etl.archived_sources,
    etl.restored_warehouse,
    etl.stored_star,
    # Results are only partially specified; see test_etl and test_graphs.
    etl.reset_schema,
    etl.strict_build_star,
    etl.write_events_by_session,
    affinity.approx_similar_listeners,
    affinity.artist_communities,
    affinity.artist_flow_rank,
}

CASES = {
    query.__name__: (
        query,
        sql_specs.load_statement(RELATIONS.get(query.__name__, query.__name__)),
    )
    for module in (streaming, etl, upkeep, affinity, quality, reports, behaviour)
    for query in sorted(public_functions(module) - QUERIES_WITHOUT_SQL, key=repr)
} | {
    query.__name__: (
        query,
        sql_specs.expand_ctes(getattr(step_sql, query.__name__.upper())),
    )
    for query in sorted(public_functions(steps), key=repr)
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("dataset", ["awkward", "sample", "empty"])
def test_query_matches_reference_sql(spark, cluster_spark, datasets, name, dataset):
    # The "awkward" dataset has hot keys, so run it with the large-table join strategies.
    session = cluster_spark if dataset == "awkward" else spark
    query, sql = CASES[name]
    assert_matches_sql(query(session, datasets[dataset]), sql, datasets[dataset])
