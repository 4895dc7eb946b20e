"""Layout and visibility rules of page texts, on pages made up for the tests."""

import random
import time

from silverline.llm.html_text import visible_text


def test_cells_below_a_tall_cell_keep_their_columns():
    page = "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td rowspan=0 colspan=2>g<tr><td>h<td>i</table>"
    assert visible_text(page).split("\n") == ["a  b  c", "   d  e", "f  g", "h" + " " * 7 + "i"]


def test_a_slash_does_not_close_a_script():
    assert visible_text("<p>a<script src=x />var code;</script>b<style/>p {}</style><div/>c") == "ab\n\nc"
    assert visible_text("<svg><defs/><text>label</text><path/></svg>after") == "label\nafter"


def test_dialogs_show_only_when_open():
    assert visible_text("a<dialog>no</dialog><dialog open>yes</dialog>") == "a\nyes"


def test_visible_parts_of_unseen_elements_show():
    page = "<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no<i>no</i></div><div style='display:none'>no<b style='visibility:visible'>no</b></div>"
    assert visible_text(page) == "yes"
    assert visible_text("<table style='visibility:hidden'><tr><td>no</table>end") == "end"


def test_time_grows_with_the_page():
    started = time.process_time()
    for page in (
        "<i>" * 100_000 + "</b>" * 100_000 + "end",
        "<b><table><tr><td>" + "<i>" * 100_000 + "</b>" * 100_000 + "end",
        "<ul><li>x" * 20_000 + "end",
        "<table><tr><td>x" * 5_000 + "end",
        "<div>" * 100_000 + "<p>end",
    ):
        assert visible_text(page).endswith("end")
    assert time.process_time() - started < 30


def test_plain_blocks_match_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        parts = [(rng.choice(["div", "section", "p", "h2"]), f"w{i} x") for i in range(rng.randrange(1, 8))]
        page = "".join(f"<{tag}> {text}  </{tag}>\n" for tag, text in parts)
        wanted = ""
        for number, (tag, text) in enumerate(parts):
            apart = number and (tag in ("p", "h2") or parts[number - 1][0] in ("p", "h2"))
            wanted += ("\n\n" if apart else "\n" if number else "") + text
        assert visible_text(page) == wanted
