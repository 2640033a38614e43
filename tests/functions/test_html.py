"""Test the HTML parsing functions. All markup is synthetic, and some is intentionally malformed."""

import random
from html import escape, unescape
from html.entities import html5

from pyspark.sql.functions import transform

from docketry.functions import html
from tests.support.results import evaluate


def grid(page):
    table = html.first_table_of_class(html.strip_hidden_markup(page), "x")
    return transform(
        html.rows(table), lambda row: transform(html.cells(row), html.text)
    )


def _render_random_table(rng: random.Random, rows: list[list[str]]) -> str:
    def render_element(tag: str, content: str, attribute: str = "") -> str:
        tag = rng.choice([tag, tag.upper()])
        extra_attribute = rng.choice(
            ["", "", " nowrap", ' title="a > b"', "\n data-class='x'", " width=5"]
        )
        return f"<{tag}{extra_attribute}{attribute}>{content}</{tag}{rng.choice(['', ' '])}>"

    def random_noise() -> str:
        return rng.choice(["", "", "\n  ", "<!-- <tr><td>old</td></tr> -->"])

    def render_cell(text: str) -> str:
        content = escape(text, quote=rng.random() < 0.5)
        content = rng.choice(
            [content, render_element("b", content), f"<br/>{content}<!-- , -->"]
        )
        return render_element(rng.choice(["td", "th"]), content) + random_noise()

    body = "".join(
        render_element("tr", random_noise() + "".join(map(render_cell, row)))
        + random_noise()
        for row in rows
    )
    class_attribute = rng.choice(
        [' class="x"', " CLASS='big x'", " class=x", ' class = "x\ty"']
    )
    decoy = '<table class="xx x-y" id="x"><tr><td>no</td></tr></table><script>"<table class=x>"</script>'
    return (
        decoy
        + render_element(
            "table", rng.choice([body, render_element("tbody", body)]), class_attribute
        )
        + decoy
    )


def test_round_trips_cell_text_through_randomized_markup(spark):
    rng = random.Random(5)
    texts = ["", " a ", "A & B", "<td>", "&amp;", 'D\'X "Y"', "a\nb", "中 😀", "1 < 2"]
    tables = [
        [rng.choices(texts, k=rng.randint(0, 4)) for _ in range(rng.randint(0, 4))]
        for _ in range(500)
    ]
    expected = {_render_random_table(rng, rows): rows for rows in tables}
    assert evaluate(spark, grid, list(expected)) == expected


def test_handles_missing_end_tags_and_missing_tables(spark):
    expected = {
        "<table class=x><tr><td>a<td>b<tr><th>c</table><td>d": [["a", "b"], ["c"]],
        "<table class=x><tr><td>a</td></tr><!-- <tr><td>b</td></tr>": [["a"]],
        "<table class=X><tr><td>a</td></tr></table>": None,
        '<div class="x">Busy</div>': None,
        "": None,
        None: None,
    }
    assert evaluate(spark, grid, list(expected)) == expected


def test_entity_decoding_matches_html_unescape(spark):
    texts = [
        "&amp;lt; &nbsp;&eacute;&AMP;",
        "&#39;&#x1F600;&#X4e2d;&#0233;",
        "&#146;&#129;",
        "&#0;&#xD800;&#9999999;",
    ]
    texts += ["A & B &; &zzz; &#; &#xg;", "&", "A&nbspB &amp C&#39S &#x41 AT&T &euro"]
    texts += ["DVO&Rcaron;AK&comma; A", "".join(f"&{name} " for name in html5)]
    assert evaluate(spark, html.text, texts) == {text: unescape(text) for text in texts}


def test_large_table_and_cell_are_not_truncated(spark):
    page = (
        "<table class=x>"
        + "<tr><td>a</td></tr>" * 30_000
        + f"<tr><td>{'<i>b</i>' * 100_000}</td></tr></table>"
    )
    actual = evaluate(spark, grid, [page])[page]
    assert (len(actual), actual[-1]) == (30_001, ["b" * 100_000])


def test_element_lookup_matches_whole_class_token_and_stops_at_matching_end_tag(spark):
    expected = {
        '<td class="x_old">no</td><td class="a x"><a href="?class=x">1</a>2</td><td class="x">3</td>': "12",
        '<td><span class="x">a<span>b</span>c</span>d</td>': "abc",
        f'<td><span class="x">DOE{"<SPAN>" * 20},{"</span>" * 20}<span/> JANE</span>after<span>too</span>': "DOE, JANE",
        '<td><b class="x">never<b> closed</b><td>next': "never closed",
        '<td><img class="x">after</td>': "",
        '<td class="x">a<td>b': "a",
        '<td title="class=x">no</td>': None,
    }
    actual = evaluate(
        spark,
        lambda row: html.text(html.first_elements_of_classes(row, ["x"])[0]),
        list(expected),
    )
    assert actual == expected


def test_labelled_values_pair_label_with_adjacent_td_in_same_row(spark):
    table = "<tr><th>A:</th> <td><b>1</b></td><td>B:</td></tr><tr><td>C:</td><th>2</th></tr><tr><td>D:<td>"
    pairs = evaluate(spark, html.labelled_values, [table])[table]
    assert [(pair["label"], pair["value"]) for pair in pairs] == [
        ("A:", "1"),
        ("1", "B:"),
        ("D:", ""),
    ]


def test_records_use_first_occurrence_of_duplicate_header(spark):
    table = "<tr><th>B<th>A<th>A<tr><td>1<td>2<td>3<tr><td>short"
    columns = {"a": "A", "b": "B", "c": "C"}
    complete_row = {"a": "2", "b": "1", "c": None}
    ragged_row = {"a": None, "b": "short", "c": None}
    assert evaluate(spark, lambda text: html.records(text, columns), [table])[
        table
    ] == [complete_row]
    with_ragged = evaluate(
        spark, lambda text: html.records(text, columns, drop_ragged=False), [table]
    )
    assert with_ragged[table] == [complete_row, ragged_row]
