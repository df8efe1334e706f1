"""Extract the article from web pages.

A page is cut into flat text blocks. Each is described by its number of words and the share of
them in links, by the same figures of the blocks around it, and by what the markup says of its
place. A decision tree trained on the small table below says which blocks are article text.

Where a page marks its article, that decides. Elsewhere text does: headings lead to long text,
menus to links. A class that is named like an advert or a widget only costs a block that is short
or full of links, since page builders give such names to articles too.

Pages are independent, so extraction is a map over rows.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Labelled blocks: their words and share of linked words; the most words outside links in one of
#: the two blocks before, and the linked share of the nearest; the same for the blocks after; the
#: place (see PLACES), and whether to keep the block.
LABELLED_BLOCKS = """
words links  before before_links  after after_links  place  keep
    5   0.0      35          0.0     90         0.4      0     0
    8   0.0      35          0.3      0         0.0      0     0
   35   0.0       8          0.3     25         0.0      0     0
   60   0.0      12          0.1      0         0.0      0     0
   90   0.0      25          0.6      1         0.0      0     0
   18   0.3      45          1.0      1         0.4      0     0
   14   0.0      25          1.0     35         0.0      1     0
   25   0.0      40          1.0     12         1.0      1     0
   25   0.2      45          0.4      0         0.0      1     0
    2   0.4      18          0.0     15         0.1      1     0
   60   0.4      18          0.1     15         0.5      1     0
   90   0.4       0          0.0     60         0.5      1     0
   45   0.6       5          0.0      0         0.0      1     0
   14   1.0      35          0.6     60         0.5      1     0
   60   0.0       8          0.3      0         0.0      1     1
   40   0.1       3          0.1     45         0.5      1     1
   45   0.3      40          0.0      0         0.0      1     1
    1   0.0       8          1.0     14         1.0      2     0
    3   0.0       0          0.0     15         0.6      2     0
    3   0.0      25          1.0     12         0.0      2     0
    3   0.0      12          0.1      5         0.3      2     0
    8   0.0       3          0.8     45         0.5      2     0
   12   0.0      60          1.0      3         0.5      2     0
    1   0.1       3          0.3      3         0.0      2     0
    1   0.1      35          1.0      3         0.3      2     0
    5   0.1      45          1.0      8         1.0      2     0
   14   0.1       3          0.4     18         1.0      2     0
    8   0.2      60          0.5     14         0.0      2     0
    5   0.3      14          0.0     40         1.0      2     0
    8   0.3       8          0.0      0         0.0      2     0
    1   0.4      25          0.6     14         0.0      2     0
    2   0.4      15          1.0     12         0.0      2     0
    8   0.5      60          1.0      0         0.0      2     0
   14   0.5       2          0.0     25         1.0      2     0
   35   1.0      45          0.2     35         0.4      2     0
   45   1.0      12          0.0     18         0.5      2     0
   60   1.0      15          0.5     45         0.0      2     0
    1   0.0      60          0.3     15         0.4      2     1
    2   0.0      15          0.1      5         0.1      2     1
    5   0.0      15          1.0     18         0.0      2     1
    8   0.0       1          0.0     25         0.2      2     1
   14   0.0       1          1.0     45         0.0      2     1
   15   0.0      90          0.5     45         0.0      2     1
   18   0.0      40          1.0     60         0.0      2     1
   40   0.0       2          0.4      1         0.4      2     1
    3   0.2      60          0.0     45         0.2      2     1
   35   0.2       5          0.0     40         1.0      2     1
   90   0.2      12          0.4     15         0.1      2     1
    3   0.3      45          0.4      8         0.2      2     1
   25   0.3       5          0.4      5         0.1      2     1
    1   0.4      40          0.0     14         0.0      2     1
   14   0.4      25          1.0     90         0.1      2     1
   18   0.4      25          0.4      1         0.5      2     1
   25   0.4      14          0.1      1         0.1      2     1
   90   0.4       2          0.5     40         1.0      2     1
   60   0.2      25          0.2     18         0.5      3     1
    2   0.6       2          0.4     18         1.0      3     1
    1   1.0      90          0.3     35         0.3      3     1
   12   1.0       0          0.0      1         0.0      3     1
   90   1.0       2          0.6     18         1.0      3     1
"""
#: What the markup says of a block: not part of the article, named like other matter, nothing, in the article.
PLACES = OUTSIDE, NAMED_OTHER, UNMARKED, IN_ARTICLE = range(4)
#: A page's article is taken to be marked if the marked text is at least this share of all that isn't other matter.
MARKED_SHARE = 1 / 3

#: Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|textarea|select|button|iframe|svg|object|title"
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_SILENT})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>="']+|=\s*"[^"]*"|=\s*'[^']*'|[="'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.I | re.S)
#: Elements that end a block of text; all others are part of the running text.
_BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose end is tracked, since what they hold depends on them.
_FRAMES = set("address article aside blockquote details dialog div figure footer form header main menu nav ol section table ul".split())
_OTHER_ELEMENTS = set("nav aside footer form menu dialog".split())
#: Names of other matter, and words that go with them. A name with any further word, such as `has-sidebar`
#: or `social-history`, may mean a layout or a topic.
_COMMENTS = set("comment comments disqus replies".split())
_OTHER_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer header masthead menu modal nav "
                   "navbar navigation newsletter notice pagination popup promo recommended related share sharing sidebar social sponsored subscribe "
                   "toolbar widget widgets".split())
_PLAIN_NAMES = set("area article articles bar block bottom box button buttons column container content entry form group holder icons inner item items "
                   "left link links list main message outer page panel post posts primary right row secondary section signup site slot stories story "
                   "text thread title top unit wrap wrapper".split())
#: The head of an article, and wrappers around content and a sidebar.
_ARTICLE_NAMES = re.compile(r"(?:.*[_-])?(?:article|entry|page|post|story)[_-]+header(?:[_-].*)?|content[_-].*", re.I)
#: What a form around a whole page holds, but one to fill in does not.
_PAGE_PARTS = re.compile(r"<(?:article|main|nav|h1)(?=[\s/>])", re.I)
_FORM_ENDS = re.compile(r"</form(?=[\s/>])", re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Block(NamedTuple):
    text: str
    words: int
    links: float
    article: bool
    #: OUTSIDE, NAMED_OTHER or UNMARKED, by the elements around the block.
    matter: int


def _matter(names: str) -> int:
    """What an element's names say it holds."""
    found = UNMARKED
    for name in names.lower().split():
        parts = {p for p in re.split(r"[_-]+", name) if p and not p.isdigit()}
        if parts <= _COMMENTS | _OTHER_NAMES | _PLAIN_NAMES and not _ARTICLE_NAMES.fullmatch(name):
            found = min(found, OUTSIDE if parts & _COMMENTS else NAMED_OTHER if parts & _OTHER_NAMES else UNMARKED)
    return found


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order: references decoded, white space as single spaces."""
    found: list[Block] = []
    frames: list[tuple[str, bool, int]] = []  # element, in an article, matter
    parts: list[str] = []
    linked: list[str] = []
    in_link = False
    page_parts, form_ends = ([m.start() for m in p.finditer(page)] for p in (_PAGE_PARTS, _FORM_ENDS))

    def around_page(at: int) -> bool:
        """Whether a form that starts here holds parts of a page."""
        part, end = bisect(page_parts, at), bisect(form_ends, at)
        return part < len(page_parts) and (end == len(form_ends) or page_parts[part] < form_ends[end])

    def close() -> None:
        if words := html.unescape("".join(parts)).split():
            _, article, matter = frames[-1] if frames else ("", False, UNMARKED)
            share = len(html.unescape(" ".join(linked)).split()) / len(words)
            found.append(Block(" ".join(words), len(words), min(share, 1.0), article, matter))
        parts.clear()
        linked.clear()

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            if in_link:
                linked.append(parts[-1])
        at = m.end()
        if not m[3]:
            continue
        name, ends = m[3].lower(), bool(m[2])
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not ends
        elif name in _BLOCKS:
            close()
            if name not in _FRAMES:
                continue
            if ends:
                if any(f[0] == name for f in frames):
                    while frames.pop()[0] != name:
                        pass
                continue
            _, article, matter = frames[-1] if frames else ("", False, UNMARKED)
            names = " ".join("".join(n) for n in _NAMES.findall(m[4]))
            own = name in _OTHER_ELEMENTS and not (name == "form" and around_page(m.start()))
            if name == "main":
                matter = UNMARKED
            elif own or (name == "header" and not article):
                matter = OUTSIDE
            else:
                matter = min(matter, _matter(names))
            frames.append((name, article or name in ("article", "main"), matter))
    parts.append(page[at:])
    close()
    return found


def features(found: list[Block]) -> np.ndarray:
    """A row for each block, with the columns of LABELLED_BLOCKS but the last."""
    words, links, article, matter = np.array([b[1:] for b in found], float).reshape(-1, 4).T
    plain = np.pad(words * (1 - links), 2)
    n = len(found)
    before, after = np.maximum(plain[:n], plain[1 : n + 1]), np.maximum(plain[3 : n + 3], plain[4:])
    near = np.pad(links, 1)
    own = words * (1 - links) * (matter == UNMARKED)
    marked = (own * article).sum() >= MARKED_SHARE * own.sum() and article.any()
    place = np.where((matter == UNMARKED) & (article > 0), IN_ARTICLE, matter)
    if marked:
        place = np.where(article > 0, place, OUTSIDE)
    return np.stack([words, links, before, near[:n], after, near[2:], place], axis=1)


class Node(NamedTuple):
    """Rows with `feature` up to `limit` go to `low`, others to `high`; a leaf has only `keep`."""

    keep: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None


def train(rows: np.ndarray, keep: np.ndarray) -> Node:
    """A tree that splits where the two sides are purest, until each leaf has one label."""
    def impurity(labels: np.ndarray) -> float:
        return len(labels) * labels.mean() * (1 - labels.mean())

    splits = []
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= limit
            splits.append((impurity(keep[low]) + impurity(keep[~low]), f, limit))
    if keep.all() or not keep.any() or not splits:
        return Node(keep.mean() >= 0.5)
    _, f, limit = min(splits)
    low = rows[:, f] <= limit
    return Node(keep.mean() >= 0.5, f, limit, train(rows[low], keep[low]), train(rows[~low], keep[~low]))


def classify(node: Node, rows: np.ndarray) -> np.ndarray:
    if node.low is None or node.high is None:
        return np.full(len(rows), node.keep)
    return np.where(rows[:, node.feature] <= node.limit, classify(node.low, rows), classify(node.high, rows))


def default_tree() -> Node:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()[1:]], float)
    return train(table[:, :-1], table[:, -1] > 0)


def main_text(page: Column, tree: Node | None = None) -> Column:
    """The article's blocks, joined by single spaces; empty for NULL and pages without any."""
    tree = tree or default_tree()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        found = [blocks(p or "") for p in pages]
        keep = classify(tree, np.vstack([features(b) for b in found])) if found else []
        chosen = iter(keep)
        return pd.Series([" ".join(b.text for b in page if next(chosen)) for page in found], dtype=object)

    # Spark repeats a deterministic function for each use of its result.
    return extract.asNondeterministic()(page)
