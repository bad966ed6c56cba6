"""Main text of web pages: flat text blocks judged by a small decision tree.

A page is cut into text blocks at block-level tags. Each block is described by
its own and its neighbours' word count and link density and by the kind of
element around it. A decision tree, trained here on the labelled sketches below,
tells main text from the rest. The tree is a few nodes and travels with the tasks.

Defined cases: a null or empty page gives an empty text; unclosed and stray tags
are tolerated, a page cut off inside a tag, comment or script ends there; the
text of a block is kept whole, whatever its length; a form or other furniture
element around the page's main text doesn't make that text furniture.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|select|svg|title|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z|[^<]+|<",
    re.I | re.S,
)
#: Elements within a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a page's furniture, and names in class, id and role attributes that say the same.
FURNITURE_TAGS = frozenset("nav header footer aside form menu button dialog head".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertisements banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer form header login masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo promoted promotion related reply replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: What a furniture name may have besides: `site-footer` is a footer, but `no-sidebar` and `has-header` are none.
NEUTRAL_WORDS = frozenset(
    "area bar block body bottom box button buttons container content field global group inner item items left link links list main outer page post posts primary right secondary section site slot top wrap wrapper".split()
)
#: Tags and names that also stand around whole pages, closed late or never.
WRAPPERS = frozenset("form header head dialog modal popup widget login search banner".split())
#: Names of readers' comments, which may be articles of their own.
REMARKS = frozenset("comment comments disqus reply replies".split())
CONTENT_TAGS = frozenset(("article", "main"))
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: What the tree sees of a block, in this order. `text_before` and `text_after` are the unlinked words of the longest block on either side.
FEATURES = ("words", "link_density", "words_before", "density_before", "words_after", "density_after", "text_before", "text_after", "in_content", "in_furniture")
#: Kinds of blocks: fewest and most words, least and greatest share of linked words, whether in a furniture element, and whether main text.
KINDS = {
    "h": (1, 12, 0.0, 0.0, False, True),  # heading
    "p": (10, 250, 0.0, 0.3, False, True),  # paragraph
    "s": (1, 12, 0.0, 0.4, False, True),  # short paragraph
    "l": (1, 20, 0.0, 0.3, False, True),  # list item
    "k": (4, 14, 0.7, 1.0, False, True),  # sentence that is mostly a link
    "M": (1, 9, 1.0, 1.0, False, False),  # link of a menu or of a list of other pages
    "N": (1, 9, 0.0, 0.0, False, False),  # name of the site, or a notice
    "F": (3, 18, 0.0, 0.4, False, False),  # line below the text
    "A": (1, 120, 0.0, 1.0, True, False),  # whatever is in a furniture element
}
#: Made-up pages to learn from, one letter a block; brackets stand for an article element.
SKETCHES = (
    "AAA[hppkplllhsp]A", "AA[hpspkpsMMM]AA", "A[hsss]A", "[p]", "[hhppslllpkphpMMMM]", "AA[slll]MMMF", "NMMM[hpApsphps]F", "AAAA[hpppspAAA]A",
    "NMMMMhpphspkplllpF", "MMhpF", "AAhphpsspkplllhpA", "pp", "p", "NMMMpplllphpMMMF", "AAhpspA", "MMMMM", "NF", "AAMMMAF", "AAhpkpllllpA", "hphlllphsspF",
    "[pkpMMM]", "AAhplllkphskpA", "MMhpslkpslkpF", "[plkpskphkp]", "AA[pkkp]A", "[skps]", "[hMMMphp]", "[pMMMM]A", "[sMMMp]", "pkp", "pMMMF", "AApkphpA",
)
#: Pages of random sizes made from each sketch.
VARIANTS = 12
#: Blocks below which a branch isn't split.
LEAST_ROWS = 8


def block_features(blocks: list[tuple[int, float, bool, bool]]) -> list[tuple]:
    """What the tree sees of each block, from its words, link density and whether it is inside content and furniture elements."""
    plain = [0 if furniture else round(n * (1 - linked)) for n, linked, _, furniture in blocks]
    before, after = [0, *accumulate(plain, max)], [0, *accumulate(reversed(plain), max)][::-1]
    sizes = [(0, 0.0), *(b[:2] for b in blocks), (0, 0.0)]
    return [(*sizes[i + 1], *sizes[i], *sizes[i + 2], before[i], after[i + 1], *b[2:]) for i, b in enumerate(blocks)]


def labelled_blocks(seed: int = 0) -> list[tuple]:
    """The features of the sketches' blocks, then 1 for main text."""
    dice, rows = random.Random(seed), []
    for sketch in SKETCHES * VARIANTS:
        blocks, labels, content = [], [], False
        for letter in sketch:
            if letter in "[]":
                content = letter == "["
                continue
            fewest, most, least, greatest, furniture, main = KINDS[letter]
            blocks.append((round(fewest * (most / fewest) ** dice.random()), dice.choice([least, greatest, dice.uniform(least, greatest)]), content, furniture))
            labels.append(main)
        rows += [(*f, main) for f, main in zip(block_features(blocks), labels, strict=True)]
    return rows


@dataclass(frozen=True)
class Node:
    """A split (`feature` at most `limit` goes low) or, without a feature, a verdict."""

    main: bool
    feature: int | None = None
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def train_tree(rows=None, depth: int = 8) -> Node:
    """Decision tree that splits on the feature and limit with the least Gini impurity."""
    table = np.array(labelled_blocks() if rows is None else rows, float)
    x, y = table[:, :-1], table[:, -1]
    verdict = Node(bool(y.mean() >= 0.5))
    if depth == 0 or len(y) < LEAST_ROWS or y.min() == y.max():
        return verdict
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, float(limit), low)
    if best is None:
        return verdict
    _, f, limit, low = best
    return Node(verdict.main, f, limit, train_tree(table[low], depth - 1), train_tree(table[~low], depth - 1))


def is_main(tree: Node, features: tuple) -> bool:
    while tree.feature is not None:
        tree = tree.low if features[tree.feature] <= tree.limit else tree.high
    return tree.main


def _furniture_names(tag: str, attributes: str) -> set[str]:
    """The tag and the words in whole class names, ids and roles that say that an element holds furniture."""
    found = {tag} & FURNITURE_TAGS
    if attributes and tag not in ("html", "body"):
        for name in " ".join("".join(m) for m in HINT.findall(attributes)).lower().split():
            words = set(re.findall(r"[a-z]+", name))
            if words <= FURNITURE_WORDS | NEUTRAL_WORDS:
                found |= words & FURNITURE_WORDS
    return found


@dataclass
class Mark:
    """An element that looks like furniture, and the range of blocks in it."""

    names: set[str]
    in_content: bool
    first: int
    last: int = 0
    mains: int = 0


def _covered(marks: Iterable[Mark], n: int) -> list[bool]:
    change = [0] * (n + 1)
    for m in marks:
        change[m.first] += 1
        change[m.last] -= 1
    return [depth > 0 for depth in accumulate(change[:n])]


def in_furniture(marks: list[Mark], words: list[int], in_content: list[bool]) -> list[bool]:
    """Whether each block, of so many unlinked words, is in furniture.

    A mark doesn't count if its element encloses `main` or most of the text in
    articles, or, for names that also stand around whole pages, most of the text.
    """
    marks = [m for m in marks if not m.mains]
    if not marks:
        return [False] * len(words)
    remarks = _covered((m for m in marks if m.names & REMARKS), len(words))
    own = [0 if r else n for n, r in zip(words, remarks, strict=True)]
    articles = [n if c else 0 for n, c in zip(own, in_content, strict=True)]
    has_articles = any(articles)
    before = [0, *accumulate(articles if has_articles else own)]

    def encloses_page(m: Mark) -> bool:
        may = m.names <= WRAPPERS or (has_articles and not m.in_content)
        return may and 2 * (before[m.last] - before[m.first]) > before[-1]

    return _covered((m for m in marks if not encloses_page(m)), len(words))


def text_blocks(page: str) -> list[tuple[str, float, bool, bool]]:
    """Text, link density, and whether inside content and furniture elements, of each non-empty block."""
    blocks, words, parts, linked, link_depth = [], [], [], 0, 0
    stack: list[tuple[str, bool, Mark | None]] = []
    marks: list[Mark] = []
    content_depth, mains = 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            total = sum(len(p.split()) for p in parts)
            blocks.append((text, linked / max(1, total), content_depth > 0))
            words.append(total - linked)
        parts.clear()
        linked = 0

    def close() -> str:
        nonlocal content_depth
        tag, content, mark = stack.pop()
        content_depth -= content
        if mark:
            mark.last, mark.mains = len(blocks), mains - mark.mains
        return tag

    for m in TOKEN.finditer(page):
        token, tag = m[0], m[3]
        if tag is None:
            if m[1]:
                if m[1].lower() not in INLINE:
                    parts.append(" ")
            elif token[0] != "<" or token == "<":
                parts.append(token)
                linked += len(token.split()) if link_depth else 0
            continue
        tag = tag.lower()
        if tag == "a":
            link_depth = 0 if m[2] else 1
            continue
        if tag == "br":
            parts.append(" ")
        if tag in INLINE:
            continue
        flush()
        link_depth = 0
        if tag in VOID or m[4].endswith("/"):
            continue
        if not m[2]:
            names = _furniture_names(tag, m[4])
            if tag not in ("p", "li", "td", "tr", "th", "dt", "dd", "option") or names:  # those often stay open and contain no furniture
                mark = Mark(names, content_depth > 0, len(blocks), mains=mains) if names else None
                if mark:
                    marks.append(mark)
                stack.append((tag, tag in CONTENT_TAGS, mark))
                content_depth += tag in CONTENT_TAGS
                mains += tag == "main"
        elif any(t == tag for t, _, _ in stack):
            while close() != tag:
                pass
    flush()
    while stack:
        close()
    return [(*b, f) for b, f in zip(blocks, in_furniture(marks, words, [b[2] for b in blocks]), strict=True)]


def main_text(page: str | None, tree: Node) -> str:
    """Main blocks of a page in order, an empty line between them."""
    blocks = text_blocks(page or "")
    features = block_features([(len(text.split()), *rest) for text, *rest in blocks])
    kept = [b[0] for b, f in zip(blocks, features, strict=True) if is_main(tree, f)]
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, tree: Node | None = None) -> DataFrame:
    """page_id, url and the main text of each row of `pages` (page_id, url, html); other columns are ignored."""
    tree = tree or train_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p.as_py(), tree) for p in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
