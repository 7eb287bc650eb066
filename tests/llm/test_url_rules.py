"""Compare URL rule matching with a brute-force reference. The URLs are synthetic."""

from collections import Counter
from itertools import product

import duckdb
import pyarrow as pa
import pytest

from airtally.llm.queries import url_verdicts
from airtally.llm.url_rules import apply_url_rules, create_rule_table
from airtally.sqlspec import get_statement
from tests.comparison import assert_same_tables
from tests.llm.corpora import (
    create_df,
    read_sample_rows,
    count_by_columns,
    write_dataset,
)

PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})
EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://org/",
    "http://EXAMPLE.Org/es/x",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org.net/es/",
    "http://É.example.org/en/19?x=/es/#y",
    "http://example.org?next=http://example.org/es/",
    "http://user@example.org:80/es/",
    "http://..com/de/\n",
    "http://" + "a." * 20_000 + "com/de/" + "b/" * 20_000,
)


def test_url_verdicts_match_reference_sql(spark, sample_dir, tmp_path, either_size):
    rows = (
        read_sample_rows(sample_dir, "pages")
        + [*enumerate(EDGE_CASE_URLS)] * 2
        + [(None, "http://a.com/fr/")] * 200
    )
    data_dir = write_dataset(tmp_path, rows, "pages", PAGE_SCHEMA)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT page_id, url FROM '{data_dir}/pages.parquet'"
        )
        expected = connection.sql(get_statement("url_verdicts")).to_arrow_table()
    assert_same_tables(url_verdicts(spark, data_dir).toArrow(), expected)


def test_full_digests_resolve_hash_prefix_collisions(spark):
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in product("abc", repeat=count)
    ]
    paths = [
        "",
        *(
            "/" + "".join(letters)
            for count in range(4)
            for letters in product("x/", repeat=count)
        ),
    ]
    host_paths = list(product(hosts, paths))
    rules = [("allow", *pair) for pair in host_paths[5::7]] + [
        ("block", *pair) for pair in host_paths[5::11]
    ]

    def find_best_match(host: str, path: str) -> tuple:
        matches = [
            (
                len(host_suffix + path_prefix),
                host_suffix.count("."),
                verdict,
                host_suffix + path_prefix,
            )
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        return max(matches, default=("none", None))[-2:]

    pages_df = create_df(
        spark,
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(host_paths)],
        PAGE_SCHEMA,
    )
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules), default="none", prefix_bytes=1
    )
    assert count_by_columns(verdicts_df, "host", "path", "verdict", "rule") == Counter(
        (*pair, *find_best_match(*pair)) for pair in host_paths
    )


def test_handles_empty_inputs_and_rejects_malformed_rule(spark):
    pages_df = create_df(spark, [(1, "http://a.org/")], PAGE_SCHEMA)
    assert apply_url_rules(
        pages_df.limit(0), create_rule_table(spark, [("block", "org", None)])
    ).isEmpty()
    assert count_by_columns(
        apply_url_rules(pages_df, create_rule_table(spark, []))
    ) == {(1, "a.org", "/", None, "allow"): 1}
    with pytest.raises(Exception, match="Not a valid URL rule"):
        apply_url_rules(
            pages_df, create_rule_table(spark, [("block", "org", "no-slash")])
        )
