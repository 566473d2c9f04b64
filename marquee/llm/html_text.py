"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text. The first pass judges blocks by their
length, link density and share of stop words; short ones stay ambiguous and
take, in the second pass, the label of the nearest decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he her his i in is it not of on or she that the they this to was we were which with you
au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas pour que qui sa se son sur un une vous
aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie sind so und von war wie wir zu zum
al como con de del el ella en es esta este la las lo los más no para pero por que se sin son su sus un una y ya
al che con da dei del della di e gli i il in la le lo nel non per più si sono un una
ao com da do dos e em não na no nos o os para por que se uma
aan dat de een en het ik in is niet op te van voor zijn
""".split())

# Elements whose content is never text of the page.
RAW = "script|style|noscript|template|textarea|select|svg|iframe|object|canvas|title"
DROPPED = frozenset("nav aside footer form button dialog menu head".split())
BLOCK = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
CONTENT = frozenset(["article", "main"])
# A form that holds one of these is wrapped around the page.
PAGE_PARTS = CONTENT | {"aside", "footer", "h1", "header", "nav"}

# Words in class, id and role that name parts around the article.
AROUND = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disclaimer"
    r"|disqus|foot|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|overlay|pager"
    r"|pagination|popup|promo\w*|recommend\w*|related|replies|reply|respond|search|shar(?:e|ing)|sidebar|signup|social|sponsor\w*"
    r"|subscribe|subscription|teaser|toolbar|widget)(?:$|[-_\s])"
)
HOLDS_ARTICLE = re.compile(r"(?:^|[-_\s])(?:article|body|container|content|has|main|no|page|post|with|wrap\w*)(?:$|[-_\s])")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+>""",
    re.I | re.S,
)
WORD = re.compile(r"[^\W\d_]+")

SHORT, LONG = 70, 200
LINKED, ALL_LINKS, FEW_STOPS, MANY_STOPS = 0.3, 0.8, 0.1, 0.2


@dataclass
class Block:
    """A run of text without block boundaries."""

    content: bool
    around: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""

    def judge(self) -> bool | None:
        """First pass: True for article text, False for boilerplate, None if ambiguous."""
        n = len(self.text)
        words = WORD.findall(self.text.lower())
        stops = sum(map(STOP_WORDS.__contains__, words)) / max(1, len(words))
        # Sentences may hold links and copyright signs; lists of links and imprints have few stop words.
        if self.linked > ALL_LINKS * n or stops < MANY_STOPS and (self.linked > LINKED * n or "©" in self.text):
            return False
        if n < SHORT:
            return None
        if stops >= MANY_STOPS or n >= LONG and stops >= FEW_STOPS:
            return True
        return None


def _blocks(page: str) -> list[Block]:
    """Cut a page into blocks, leaving out the elements around the article."""
    blocks, block = [], Block(False, 0)
    content = links = depth = around = 0
    closing, unclosed, forms, at = "", set(), set(), 0

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            if links:
                block.linked += len(text.strip())

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        opens = not token[2]
        if name == "a":
            links = int(opens)
        elif name == "br":
            add(" ")
        if name in CONTENT:
            content = max(0, content + (1 if opens else -1))
        if closing == "form" and opens and name in PAGE_PARTS:
            closing = ""  # what it encloses is judged like the rest
        if closing:
            if name == closing:
                depth += 1 if opens else -1
                if not depth:
                    closing = ""
                    unclosed.discard(around)
        elif opens and name not in ("html", "body", "main", "br", "hr", "img", "input", "meta", "link"):
            names = " ".join(a or b or c for a, b, c in NAMES.findall(token[4])).lower() if token[4] else ""
            if (
                name in DROPPED
                or name == "header" and not content
                or names and AROUND.search(names) and not HOLDS_ARTICLE.search(names)
            ):
                closing, depth, around = name, 1, around + 1
                unclosed.add(around)
                if name == "form":
                    forms.add(around)
        if name in BLOCK or not closing and block.around or closing and not block.around:
            blocks.append(block)
            block = Block(content > 0, around if closing else 0)
            links = links if name == "a" else 0
    add(page[at:])
    blocks.append(block)
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    blocks = [b for b in blocks if b.text]
    # An element that never ends doesn't take the rest of the page with it, nor does a form that holds all of it.
    return [b for b in blocks if not b.around or b.around in unclosed] or [b for b in blocks if b.around in forms]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in order, joined by a space.

    White space inside a block becomes one space and character references are
    decoded. Where the page marks an article, only blocks inside it count.
    Ambiguous blocks take the label of the nearest decided block, the article's
    if two are as near; without any decided block they are kept.
    """
    blocks = _blocks(page or "")
    if any(b.content for b in blocks):
        blocks = [b for b in blocks if b.content]
    labels = [b.judge() for b in blocks]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, k = [], 0
    for i, block in enumerate(blocks):
        while k + 1 < len(decided) and decided[k + 1] <= i:
            k += 1
        near = decided[k : k + 2]
        least = min((abs(i - j) for j in near), default=0)
        if not near or any(labels[j] for j in near if abs(i - j) == least):
            kept.append(block.text)
    return " ".join(kept)


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace the ``html`` column by ``text``, the page's main text, and ``n_chars``.

    A null or empty page has an empty text. Columns of those names in
    ``pages`` are replaced, all others kept.
    """
    kept = pages.select(*(c for c in pages.columns if c not in ("text", "n_chars", column)), column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [main_text(page) for page in rows.column(rows.num_columns - 1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [*rows.schema.names[:-1], "text", "n_chars"],
                )

    schema = kept.drop(column).select("*", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return kept.mapInArrow(run, schema)
