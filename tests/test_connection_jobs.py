import os

import pytest

from linkstats.plans import connection_jobs as J
from tests.compare import assert_same, duck
from tests.conftest import data_root

JOBS = [
    (J.line_token_counts, J.LINE_TOKEN_COUNTS_SQL),
    (J.node_connection_totals, J.NODE_CONNECTION_TOTALS_SQL),
    (J.top_connected, J.TOP_CONNECTED_SQL),
    (J.top_k_connected, J.TOP_K_CONNECTED_SQL),
    (J.named_connection_totals, J.NAMED_CONNECTION_TOTALS_SQL),
    (J.hero_name_parse, J.HERO_NAME_PARSE_SQL),
    (J.least_connected_heroes, J.LEAST_CONNECTED_HEROES_SQL),
    (J.connection_histogram, J.CONNECTION_HISTOGRAM_SQL),
    (J.connection_percentiles, J.CONNECTION_PERCENTILES_SQL),
    (J.unnamed_heroes, J.UNNAMED_HEROES_SQL),
    (J.names_without_lines, J.NAMES_WITHOUT_LINES_SQL),
    (J.duplicate_name_ids, J.DUPLICATE_NAME_IDS_SQL),
    (J.name_prefix_lookup, J.NAME_PREFIX_LOOKUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_expected_sql(spark, folder, job, sql):
    tables = os.path.join(data_root(), folder)
    assert_same(job(spark, tables), duck(tables), sql)


def test_duplicate_ids_without_names_list_nothing(spark):
    from linkstats.operators.connections import duplicate_name_ids

    # Made-up parsed names: id 1 twice without a name, id 2 with two names, id 3 once.
    names = spark.createDataFrame([(1, None), (1, None), (2, "B"), (2, "A"), (2, "B"), (3, "C"), (None, "X"),
                                   (None, "Y")], "id int, name string")
    got = {r.id: (r.lines, r.names) for r in duplicate_name_ids(names).collect()}
    assert got == {1: (2, []), 2: (3, ["A", "B"])}
