"""Properties: repair leaves valid JSON alone; results do not depend on partitioning."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlift.operators import answers as A
from ledgerlift.sources.tables import read_table

scalars = st.none() | st.booleans() | st.integers(-(2**53), 2**53) | st.text(max_size=12)
json_values = st.recursive(
    scalars,
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(max_size=8), inner, max_size=4),
    max_leaves=12,
)
documents = st.dictionaries(st.text(max_size=8), json_values, max_size=4) | st.lists(json_values, max_size=4)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(documents, st.booleans()), min_size=1, max_size=25))
def test_valid_json_is_left_unchanged(spark, docs):
    rows = [(i, "F", "Q", "initial_call", json.dumps(d, indent=2 if pretty else None)) for i, (d, pretty) in enumerate(docs)]
    df = spark.createDataFrame(rows, "call_id bigint, filing_id string, query string, call_type string, response_text string")
    got = {r.call_id: r for r in A.repair_responses(df).collect()}
    for i, (d, _) in enumerate(docs):
        assert got[i].stage == 1
        assert json.loads(got[i].json) == d


def test_facts_do_not_depend_on_partitioning(spark, sf_mid):
    responses = read_table(spark, sf_mid, "responses")

    def facts(n):
        out = A.responses_to_facts(responses.repartition(n)).collect()
        return sorted((tuple(r[:-2]) + (tuple(sorted((r.extras or {}).items())), r.error) for r in out), key=repr)

    assert facts(1) == facts(7)


cell_text = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cc", "Cs", "Zl", "Zp")), max_size=10)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(cell_text, min_size=1, max_size=5), min_size=6, max_size=9))
def test_rendered_styled_table_harvests_to_its_cells(rows):
    from html import escape

    from ledgerlift.functions.markup import read_markup

    # A digit somewhere keeps the table numeric; cells are stripped and inner white space
    # runs stay as the reader joins a cell's stripped text nodes with one space.
    rows = [[" ".join(c.split()) for c in row] for row in rows]
    rows[0][0] = rows[0][0] + "1"
    html = '<div style="x"><table>' + "".join(
        "<tr>" + "".join(f"<td>{escape(c)}</td>" for c in row) + "</tr>" for row in rows
    ) + "</table></div>"
    table = read_markup(html)["tables"][0]
    assert table["tr_count"] == len(rows)
    assert table["rows"] == rows
