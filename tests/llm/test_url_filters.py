import random

from pyspark.sql.functions import lit

from creaseline import specs
from creaseline.llm import queries
from creaseline.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.llm.support import has_no_python_udfs, table, with_conflicting_columns


def pages(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


def find_best_matching_rule(host: str, path: str, rules: list[tuple]) -> tuple:
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matching_rules)[2:] if matching_rules else (None, ALLOW)


def test_deeply_nested_rules_match_brute_force(either_spark):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        path_chars = rng.choices(["a", "/", ".", "\U0010ffff"], k=rng.randint(0, 4))
        return host, rng.choice(["", *["/" + "".join(path_chars)] * 9])

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(400)
    ]
    url_parts = [generate_host_and_path() for _ in range(1500)]
    urls = [f"http://{host}{path}" for host, path in url_parts]
    verdicts_df = apply_url_rules(
        pages(either_spark, urls), create_rule_table(either_spark, rules)
    )
    expected = [
        (page_id, *parts, *find_best_matching_rule(*parts, rules))
        for page_id, parts in enumerate(url_parts)
    ]
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_url_parsing_and_matching_edge_cases(spark):
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/#top": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://example.net?to=http://a.net/": ("example.net", "", None, ALLOW),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "http://É.org/fr/"
        + "x" * 100_000: ("É.org", "/fr/" + "x" * 100_000, "org/fr/", ALLOW),
        "example.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts_df = apply_url_rules(
        pages(spark, cases), create_rule_table(spark, queries.URL_RULES)
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            verdicts_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(cases.values())


def test_handles_malformed_rules_duplicate_rows_and_conflicting_columns(spark):
    rules = [
        (ALLOW, "A.com", None),
        (BLOCK, "a.com", ""),
        (None, "b.com", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "", ""),
    ]
    rows = [(None, "x://a.com"), (1, "x://b.com/"), (1, "x://b.com/"), (2, "x:///")]
    input_df = with_conflicting_columns(
        table(spark, rows, "page_id long, url string")
    ).withColumn("host", lit(7))
    verdicts_df = apply_url_rules(
        input_df, table(spark, rules, "verdict string, host string, path string")
    )
    assert verdicts_df.columns == [*input_df.columns, "path", "rule", "verdict"]
    assert collect_sorted_rows(verdicts_df, "page_id", "host", "verdict") == [
        (1, "b.com", BLOCK),
        (1, "b.com", BLOCK),
        (2, "", ALLOW),
        (None, "a.com", BLOCK),
    ]


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            pages(spark, []), create_rule_table(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        apply_url_rules(
            pages(spark, ["x://a/"]), create_rule_table(spark, []), default=BLOCK
        ),
        "verdict",
    ) == [(BLOCK,)]


def test_corpus_verdicts_match_reference_sql(spark, corpus_dir):
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert has_no_python_udfs(verdicts_df)
    assert_results_equal(
        verdicts_df, run_sql(corpus_dir, specs.statement("url_verdicts"))
    )
