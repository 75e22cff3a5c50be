import random

from clickmill.llm import plans
from clickmill.llm.url_filter import apply_url_rules
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import read_rows

RULES_SCHEMA = "host string, path string, verdict string"

# These URLs are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/1#top",
    "http://notexample.com/en/1",
    "http://example.com:80/en/1",
    "http://example.com./en/1",
    "http://.example.com/en/\nline",
    "http://Ä.example.com/EN/",
    "a://net/es/?b://com/",
    "http://example.com/en/" + "x" * 100_000,
]


def test_plan_matches_brute_force(spark, sample_data):
    pages = read_rows(sample_data, "pages", "page_id", "url")
    expected = [
        {"page_id": page_id} | brute_force.url_verdict(url, plans.URL_RULES)
        for page_id, url in pages
    ]
    assert_same_rows(plans.url_verdicts(spark, sample_data), expected)


def test_nested_rules_across_range_partitions_with_edge_case_urls_and_column_collisions(
    table, as_if_large
):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/!", k=rng.randint(0, 4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ] + [*plans.URL_RULES, ("b", "", "block")]
    urls = [
        "https://" + "".join(generate_host_and_path()) for _ in range(1500)
    ] + EDGE_CASE_URLS * 2
    pages_df = table(
        [(url,) for url in urls],
        "url string",
        extra=["verdict", "_host", "_found", "key"],
    )
    passthrough_values = dict.fromkeys(["_host", "_found", "key"], "mine")
    expected = [
        {"url": url} | passthrough_values | brute_force.url_verdict(url, rules)
        for url in urls
    ]
    assert_same_rows(apply_url_rules(pages_df, table(rules, RULES_SCHEMA)), expected)


def test_handles_edge_case_rules_and_empty_tables(table):
    pages_df = table([("http://a.org/x",), ("http://b.org",), (None,)], "url string")
    rules = [
        ("A.org", None, "allow"),
        (None, "/", "allow"),
        ("", "", "allow"),
        ("b.org", "", None),
        ("org", "", "?"),
    ]
    verdicts_df = apply_url_rules(pages_df, table(rules, RULES_SCHEMA), default="block")
    assert collect_sorted_tuples(verdicts_df, "host", "rule", "verdict") == [
        ("", None, "block"),
        ("a.org", "a.org", "allow"),
        ("b.org", None, "block"),
    ]
    assert (
        collect_sorted_tuples(
            apply_url_rules(pages_df, table([], RULES_SCHEMA)), "verdict"
        )
        == [("allow",)] * 3
    )
    assert (
        apply_url_rules(table([], "url string"), table(rules, RULES_SCHEMA)).collect()
        == []
    )
