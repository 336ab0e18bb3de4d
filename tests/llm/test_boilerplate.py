from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

from takthouse.llm.boilerplate import drop_boilerplate, host_of, visible_lines
from takthouse.llm.jobs import pages_without_boilerplate
from takthouse.llm.tables import read_table
from tests.comparison import values
from tests.llm.corpora import rows_of


def reference_remove_boilerplate(pages: list[tuple]) -> Counter:
    """Remove boilerplate with the default thresholds and return a Counter of (id, site, text, lines dropped) rows."""
    pages_per_site = Counter(site for _, site, _ in pages)
    pages_per_line = Counter()
    for _, site, text in pages:
        pages_per_line.update(
            {(site, line.strip(" \t\r")) for line in (text or "").split("\n")}
        )
    boilerplate = {
        (site, line)
        for (site, line), n in pages_per_line.items()
        if line and n >= 5 and n / pages_per_site[site] > 0.05
    }
    cleaned = Counter()
    for page_id, site, text in pages:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (site, line.strip(" \t\r")) not in boilerplate
        ]
        cleaned[
            page_id,
            site,
            text and "\n".join(content_lines),
            len(lines) - len(content_lines),
        ] += 1
    return cleaned


def test_boilerplate_removal_matches_reference(spark, corpus):
    pages = (
        read_table(spark, corpus, "pages")
        .select("page_id", host_of("url"), visible_lines("html"))
        .collect()
    )
    assert Counter(
        map(tuple, pages_without_boilerplate(spark, corpus).collect())
    ) == reference_remove_boilerplate(pages)


def test_drop_boilerplate_preserves_other_columns(large, corpus):
    documents_df = read_table(large, corpus, "documents")
    cleaned_df = drop_boilerplate(documents_df, "source", count_as="gone")
    assert cleaned_df.columns == [*documents_df.columns, "gone"]
    expected = reference_remove_boilerplate(
        rows_of(corpus, "documents", "doc_id", "source", "text")
    )
    assert Counter(values(cleaned_df, "doc_id", "source", "text", "gone")) == expected


def test_drops_lines_only_when_per_site_page_ratio_exceeds_threshold(spark):
    shop_texts = ["menu\nhalf\n\nown\nown\nown", " menu\r\nhalf\n", "menu\nmenu", None]
    rows = [
        *((n, "shop", text) for n, text in enumerate(shop_texts)),
        (4, "blog", "menu"),
        (5, None, "x"),
        (6, None, "x\ny"),
    ]
    pages_df = spark.createDataFrame(rows, "id long, site string, text string")
    cleaned_df = drop_boilerplate(pages_df, "site", max_ratio=0.5, min_pages=2)
    texts = [text for _, text in values(cleaned_df, "id", "text")]
    assert texts == ["half\n\nown\nown\nown", "half\n", "", None, "menu", "", "y"]


def test_long_duplicate_pages_are_cleaned_in_linear_time(spark):
    text = concat(
        lit("".join(f"{n}\n" for n in range(200_000)) + "own "),
        col("id").cast("string"),
    )
    cleaned_df = drop_boilerplate(spark.range(5).withColumn("text", text), lit("site"))
    assert values(cleaned_df, "text") == [f"own {n}" for n in range(5)]


@pytest.mark.parametrize(
    ("function", "given", "expected"),
    [
        (host_of, "HTTPS://me:secret@Shop.Example:80/a@b?c", "shop.example"),
        (host_of, "http://[::1]:80#top", "[::1]"),
        (host_of, "/relative", None),
        (
            visible_lines,
            '<script>"</p>"</script><!-- <p>x --><P>a <b>b</b> < c</P>\n<br>d<style>',
            "a b < c\nd",
        ),
    ],
)
def test_extracts_host_and_visible_lines(spark, function, given, expected):
    assert spark.range(1).select(function(lit(given))).first()[0] == expected
