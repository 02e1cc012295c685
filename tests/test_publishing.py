"""The catalogue describes every column of every published table."""

from kinsight import queries


def test_catalogue(spark, sf0001):
    rows = queries.published_table_catalogue(spark, sf0001).collect()
    assert len({(r.table_name, r.column_name) for r in rows}) == len(rows)
    by_table = {}
    for r in rows:
        assert r.table_description.strip() and r.column_description.strip()
        by_table.setdefault(r.table_name, {})[r.column_name] = r
    assert len(by_table) == 14
    published = queries.PUBLISHED_NAMES
    for name, columns in by_table.items():
        table = getattr(queries, name)(spark, sf0001)
        assert [published.get(c, c) for c in table.columns] == list(columns), name
        assert [t for _, t in table.dtypes] == [c.data_type for c in columns.values()], name
        assert not {"household_id", "hh_id"} & set(columns)
    mart = queries.household_mart(spark, sf0001)
    assert by_table["household_mart"]["income"].filled_rows == mart.where("income is not null").count()
    assert by_table["household_mart"]["unit_id"].filled_rows == mart.count()
