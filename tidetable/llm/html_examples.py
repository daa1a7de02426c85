"""A small labelled dataset of pages for training the default block classifier.

The pages are synthetic. Block features don't depend on wording, so a layout only specifies word
counts and positions: ``[+40]`` is about 40 words of content and ``[-8]`` about 8 of boilerplate.
Each uppercase placeholder expands to one of its options in ``_PLACEHOLDER_CHOICES``.
"""

from __future__ import annotations

import random
import re
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tidetable.sources.literal import create_dataframe

_PLACEHOLDER_CHOICES = {
    "LINKS": (
        "<div><a href=/>[-1]</a> <a href=/>[-2]</a> <a href=/>[-1]</a></div>",
        "<ul><li><a href=/>[-1]</a><li><a href=/>[-3]</a><li><a href=/>[-9]</a></ul>",
        "<p>[-1] <a href=/>[-12]</a></p>",
        "<p>[-2] <a href=/>[-9]</a></p>",
        "<h3><a href=/>[-7]</a></h3><h3><a href=/>[-5]</a></h3>",
    ),
    "LABEL": ("<div>[-3]</div>", "<div>[-7]</div>", "<p>[-6]</p>", "<h3>[-2]</h3>"),
    "BLURB": ("LABEL", "<p>[-25]</p>", "<div>[-20]</div>", "LABEL<p>[-30]</p>"),
    "COMMENT": ("<div>LABEL<p>[-20]</p></div>", "<div>LABEL<div>[-40]</div></div>"),
    "ADVERT": (
        "<div class=ad>BLURB</div>",
        "<aside><p>[-60]</p></aside>",
        "<form>LABEL</form>",
    ),
    "HEADER": (
        "<header><h1>[-2]</h1>LABEL</header>",
        "<header>LINKS<h1>[-3]</h1></header>",
        "<div id=header>LABEL<h1><a href=/>[-2]</a></h1></div>",
    ),
    "TITLE": (
        "<h1>[+2]</h1>",
        "<h1>[+6]</h1>",
        "<h1>[+11]</h1>",
        "<h1><a href=/>[+7]</a></h1>",
    ),
    "LONG": ("<p>[+60]</p>", "<p>[+150]</p>", "<div>[+80]</div>"),
    "SHORT": (
        "<p>[+1]</p>",
        "<p>[+6]</p>",
        "<p>[+20]</p>",
        "<div>[+2]</div>",
        "<div>[+12]</div>",
        "<h2>[+4]</h2>",
        "<p>[+15] <a href=/>[+4]</a> [+10]</p>",
        "<p><a href=/>[+4]</a> [+9]</p>",
        "<p><a href=/>[+2]</a> [+4]</p>",
        "<ul><li>[+3]<li>[+9]</ul>",
    ),
    "PART": (
        "LONG",
        "LONG",
        "LONG",
        "SHORT",
        "SHORT",
        "SHORT",
        "SHORT",
        "ADVERT",
        "LINKS",
    ),
    "TEXT": ("LONG PART PART LONG", "LONG PART LONG PART PART LONG"),
    "BODY": ("TEXT", "SHORT TEXT", "TEXT SHORT", "TEXT PART SHORT", "TEXT SHORT LINKS"),
    # Very short content can only be distinguished from boilerplate by its markup.
    "ANY": ("BODY", "BODY", "SHORT", "SHORT SHORT"),
}
_LAYOUTS = (
    # Sectioning elements.
    "<article>ANY</article>",
    "<main>ANY</main>",
    "<nav>LINKS</nav>ADVERT<article>TITLE ANY</article><footer>BLURB</footer>",
    """HEADER<nav>LINKS</nav>BLURB<article>TITLE<div>ANY</div>
    <div>ANY</div>LINKS</article><section id=comments><article><p>[-90]</p></article></section>""",
    "LINKS<main><article>TITLE SHORT<div>BODY</div>SHORT</article>COMMENT<p>[-90]</p></main>BLURB",
    # Named containers.
    """HEADER<div class=cookie-notice><p>[-40]</p></div>LINKS
    <div id=content>TITLE ANY</div><div class=sidebar>BLURB LINKS</div>BLURB""",
    "BLURB<main>LINKS TITLE<div>TEXT</div><div>LABEL COMMENT COMMENT</div></main><p>[-60]</p>",
    "HEADER<div class=post>TITLE<div>BODY</div></div>BLURB",
    # Anonymous containers and table layouts.
    "<div>LABEL LINKS</div>BLURB<div>TITLE BODY</div><div>COMMENT COMMENT</div>BLURB LINKS",
    "<div><h1>[-2]</h1>LINKS</div><div>TITLE<div>TEXT</div></div><div>BLURB LINKS</div>",
    "<table><tr><td>[-4]<tr><td>LINKS<td>TITLE BODY<td>BLURB LINKS<tr><td>[-11]</table>",
    # No containers: block length and neighbouring blocks are the only signals.
    "TITLE BODY",
    "LABEL LINKS LABEL LINKS TITLE TEXT LINKS LABEL LINKS LABEL",
    "HEADER LINKS LABEL LINKS TITLE TEXT LINKS LABEL LABEL LABEL",
)
_PAGES_PER_LAYOUT = 20
_PLACEHOLDER_PATTERN = re.compile("[A-Z]+")


def generate_example_pages(spark: SparkSession) -> DataFrame:
    """Generate deterministic pages for each layout, with columns ``html`` and ``main_text``."""
    rng = random.Random(0)
    pages = [_render_layout(layout, rng) for layout in _LAYOUTS * _PAGES_PER_LAYOUT]
    return create_dataframe(spark, pages, "html string, main_text string").coalesce(1)


def _render_layout(layout: str, rng: random.Random) -> tuple[str, str]:
    word_ids, article_parts = count(), []

    def generate_text(match: re.Match) -> str:
        n_words = max(1, round(int(match[2]) * rng.uniform(0.5, 1.5)))
        text = " ".join(f"w{next(word_ids):04}" for _ in range(n_words))
        if match[1] == "+":
            article_parts.append(text)
        return text

    while _PLACEHOLDER_PATTERN.search(layout):
        layout = _PLACEHOLDER_PATTERN.sub(
            lambda match: rng.choice(_PLACEHOLDER_CHOICES[match[0]]), layout
        )
    return re.sub(r"\[([+-])(\d+)]", generate_text, layout), " ".join(article_parts)
