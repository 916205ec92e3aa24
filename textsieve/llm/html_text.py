"""Main text of web pages: containers are scored on each page, and hosts vote on where text lies."""

from __future__ import annotations

import html as entities
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm.tables import by_slices, written
from textsieve.llm.url_filter import host_of

#: Comments, elements without text of their own, tags, and a tag that the page's end cuts off.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript|iframe|svg|textarea|select)\b.*?"""
    r"""(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[a-z/!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
CONTAINERS = frozenset("article body div main section table tbody td tr".split())
BLOCKS = CONTAINERS | frozenset(
    "address aside blockquote dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr li nav ol p pre summary th thead ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in classes, ids and roles, that hold everything but the article.
ASIDE = frozenset("aside button dialog footer header menu nav".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|"
    r"related|repl(?:y|ies)|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE)
#: Of these, the ones that wrap an article only if they hold a heading of the page, or all its text.
INSERTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|consent|cookies?|newsletter|notices?|popup|promo\w*|"
    r"signup|sponsor\w*|subscribe)(?:$|[\s_-])", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Replies can be longer than the article, so only a much larger part shows that they wrap it.
REPLY_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|repl(?:y|ies))(?:$|[\s_-])", re.IGNORECASE)
#: Elements whose names say how the page looks, not that they stand beside the article.
MAIN = frozenset("article body html main".split())


@dataclass
class Page:
    """Containers (``path``, ``name``, number of the outer one) and the text blocks they hold.

    A path is kept as a hash of the names from the root on, so that deep pages stay small.
    """

    paths: list[int] = field(default_factory=lambda: [0])
    names: list[str] = field(default_factory=lambda: [""])
    outer: list[int] = field(default_factory=lambda: [-1])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # container, text, linked characters

    def open(self, name: str, outer: int) -> int:
        """Add a container and return its number."""
        inner = xxhash.xxh64_intdigest(f"{self.paths[outer]}>{name}".encode("utf-8", "replace"))
        self.paths.append(inner - (1 << 63))
        self.names.append(name)
        self.outer.append(outer)
        return len(self.paths) - 1


@dataclass
class Aside:
    """An element that may stand beside the article, or wrap it."""

    outer: int
    insert: bool = False  # an advert, notice or form
    most: float = 1.0  # part of the page's text up to which it is left out
    depth: int = 0
    held: int = 0
    heading: bool = False
    article: bool = False


def worth(text: str, linked: int) -> int:
    """Characters of a block, less for links; none if it is mostly links."""
    return max(0, len(text) - 2 * linked)


def read_page(html: str | None) -> Page:
    """Split a page into blocks, without what surrounds the article.

    A path joins the tags and classes from the root on; digits in classes are
    generalised, so that numbered containers of one template agree. Forms and
    elements with the name of an aside are left out unless they wrap the article,
    see ``_wrappers``. Of a header inside an article, its headings stay.
    """
    page, parts, linked = Page(), [], 0
    stack = [("", 0, "", False, 0)]  # tag, container, tag of the aside, link, possible aside
    opened = Counter()  # tags on the stack
    asides, places, articles = [Aside(-1)], [], []  # the aside of each block; articles and main parts

    def flush() -> None:
        nonlocal parts, linked
        if text := " ".join("".join(parts).split()):
            page.blocks.append((stack[-1][1], text, linked))
            places.append(stack[-1][4])
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            parts.append(entities.unescape(text) if "&" in text else text)
            linked += len(text) if stack[-1][3] else 0

    def close(tag: str) -> None:
        if not opened[tag]:
            return
        place = len(stack) - 1
        while stack[place][0] != tag:
            if tag not in BLOCKS and stack[place][0] in BLOCKS:
                return  # an inline end tag does not close the blocks around it
            place -= 1
        opened.subtract(e[0] for e in stack[place:])
        del stack[place:]

    html, at = html or "", 0
    for m in MARKUP.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            close(tag)
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:
            while stack[-1][0] not in BLOCKS and len(stack) > 1 or stack[-1][0] == "p" \
                    or stack[-1][0] == tag == "li":
                opened[stack.pop()[0]] -= 1
        _, container, aside, link, possible = stack[-1]
        names = " ".join("".join(n) for n in NAMES.findall(m[4])) if m[4] else ""
        if tag in HEADINGS:
            asides[possible].heading = True
            aside = "" if aside == "header" and (opened["article"] or opened["main"]) else aside
        elif tag in ASIDE and aside in ("", "header"):
            aside = tag
        if not aside and (tag == "form" or tag not in MAIN and names and ASIDE_NAMES.search(names)):
            asides.append(Aside(possible, tag == "form" or bool(INSERTS.search(names)),
                                0.9 if REPLY_NAMES.search(names) else 0.5, asides[possible].depth + 1))
            possible = len(asides) - 1
        if tag in CONTAINERS and not aside:
            container = page.open(".".join([tag, *sorted(set(re.sub(r"\d+", "0", names).split()))]), container)
            if tag in ("article", "main"):
                articles.append((container, possible))
        stack.append((tag, container, aside, link or tag == "a", possible))
        opened[tag] += 1
    add(html[at:])
    flush()

    kept = _wrappers(page, asides, places, articles)
    page.blocks = [b for place, b in zip(places, page.blocks) if kept[place]]
    return page


def _wrappers(page: Page, asides: list[Aside], places: list[int], articles: list[tuple[int, int]]) -> list[bool]:
    """For each possible aside, whether it wraps the article.

    Where the page marks an article or its main part, only what surrounds that
    does: the least wrapped one, of several that with most text. Otherwise an
    aside must hold most of the text; an advert, notice or form must hold a heading
    too, or all the text.
    """
    texts = [0] * len(page.paths)
    for place, (container, text, linked) in zip(places, page.blocks):
        asides[place].held += worth(text, linked)
        texts[container] += worth(text, linked)
    for i in range(len(asides) - 1, 0, -1):
        asides[asides[i].outer].held += asides[i].held
        asides[asides[i].outer].heading |= asides[i].heading
    for i in range(len(texts) - 1, 0, -1):
        texts[page.outer[i]] += texts[i]
    articles = [a for a in articles if texts[a[0]]]
    if articles:
        _, around = min(articles, key=lambda a: (asides[a[1]].depth, -texts[a[0]]))
        while around >= 0:
            asides[around].article = True
            around = asides[around].outer
    kept = [True]
    for own in asides[1:]:
        if articles:
            wraps = own.article
        elif own.insert and not own.heading:
            wraps = own.held == asides[0].held
        else:
            wraps = own.held > own.most * asides[0].held
        kept.append(kept[own.outer] and wraps)
    return kept


def best_path(page: Page) -> tuple[int, float]:
    """Path and score of the container with most text that is not links.

    A block counts in full for its own container and by half for the next.
    """
    scores: dict[int, float] = {}
    for container, text, linked in page.blocks:
        value = worth(text, linked)
        scores[container] = scores.get(container, 0) + value
        if container:
            outer = page.outer[container]
            scores[outer] = scores.get(outer, 0) + value / 2
    best = max(scores, key=lambda c: (scores[c], -c), default=0)
    return page.paths[best], float(scores.get(best, 0))


def _widened(page: Page, path: int) -> int | None:
    """The path of the whole article around ``path``; None if the page has no text there."""
    count = len(page.paths)
    sizes, links, own = [0] * count, [0] * count, [0] * count
    for container, text, linked in page.blocks:
        sizes[container] += len(text)
        links[container] += linked
        own[container] += len(text)
    for i in range(count - 1, 0, -1):
        sizes[page.outer[i]] += sizes[i]
        links[page.outer[i]] += links[i]
    # Containers of one path are equally deep, so none lies in another.
    under: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for i, key in enumerate(page.paths):
        under[key][0] += sizes[i]
        under[key][1] += links[i]
    if path not in under or not under[path][0]:
        return None
    at = page.paths.index(path)
    while at:
        at = page.outer[at]
        size, linked = (a - b for a, b in zip(under[page.paths[at]], under[path]))
        if not size:
            continue
        whole = not at or page.outer[at] == 0 and page.names[at].startswith("body")
        if 2 * linked >= size or whole and 2 * own[at] <= size:
            break
        path = page.paths[at]
    return path


def text_under(page: Page, path: int | None) -> str:
    """Blocks in containers of a path; of the page's own best one if it has no such text.

    The path is widened to outer containers while what they add is not mostly
    links, so that a title and lead beside the body of an article stay with it. The
    body of the page surrounds the article, so it adds only if most of that is
    text of its own, not of other containers.
    """
    path = None if path is None else _widened(page, path)
    if path is None:
        path = _widened(page, best_path(page)[0])
    held: list[bool] = []
    for own, outer in zip(page.paths, page.outer):
        held.append(own == path or outer >= 0 and held[outer])
    return "\n".join(text for container, text, _ in page.blocks if held[container])


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                 html: str = "html") -> DataFrame:
    """One row (``page_id``, ``url``, ``text``) for each row of ``pages``.

    Every page votes for its best container path, and the path with most votes
    of a host is read on all its pages, with text beside it that belongs to the
    article, so that a page with little text or a long aside follows the template of
    its host. Null and empty pages have an
    empty text and no vote. Pages without a host form one group.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.col(html).alias("html"), host_of(F.col(url)).alias("host"))

    best = by_slices("struct<path: bigint, score: double>",
                     lambda: lambda pages: [best_path(read_page(p)) for p in pages])
    text = by_slices("string", lambda: lambda pages: [text_under(read_page(p["html"]), p["path"]) for p in pages])
    votes = (rows.select("host", best(F.col("html")).alias("best")).where("best.score > 0")
             .groupBy("host", F.col("best.path").alias("path"))
             .agg(F.count("*").alias("votes"), F.sum("best.score").alias("score")))
    winners = written(votes.groupBy("host").agg(F.max(F.struct("votes", "score", "path")).alias("won"))
                      .select("host", F.col("won.path").alias("path")), "host-paths")
    return rows.join(winners, "host", "left").select("page_id", "url", text(F.struct("html", "path")).alias("text"))
