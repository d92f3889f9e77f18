"""Main text of web pages, from the container that the pages of a host agree on."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .store import stored

# Comments, elements without readable text, declarations, tags, and a tag that the page breaks off in.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|select|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Words of a class name or id: sideBar-top has three.
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new block ends an open paragraph, and these end an open one of their own kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
CONTAINERS = frozenset("html body main article section div td center".split())
SIDE_TAGS = frozenset("nav header footer aside form button menu dialog".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "notices alert popup modal overlay sidebar aside comment comments disqus respond reply replies share sharing social "
    "related recommended menu nav navbar navigation breadcrumb breadcrumbs footer header masthead newsletter subscribe "
    "signup login search widget pagination pager".split())
# Names that parts of an article may have too.
DOUBTFUL_NAMES = frozenset("alert banner header masthead notice notices overlay promo related search widget".split())
NOT_SIDE = frozenset("with has no without".split())
# Elements of running text: a name tells how they look, not that they stand beside the article.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
HEADLINES = frozenset("h1 h2".split())
CONTENT_NAMES = frozenset("article content entry post story".split())
# Elements that hold a whole article, the surest first: * marks those known by role, class or id.
WHOLE = (re.compile(r"article\b"), re.compile(r"main\b"), re.compile(r".*\*$"))


ARTICLE = re.compile(r"/article\b|\*")


class Block(NamedTuple):
    """A run of text between block tags, the containers around it from the outside in, its letters in
    links, whether it is a headline, and the number of the doubtful side element that it stands in."""

    text: str
    containers: tuple[int, ...]
    linked: int
    headline: bool
    doubt: int | None


def _side_names(tag: str, attributes: dict[str, str]) -> set[str]:
    """The parts of an element's class names and id that name side elements."""
    if tag in TEXT_TAGS or tag in ("html", "body", "main", "article"):
        return set()
    found: set[str] = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = {p.lower() for p in NAME_PART.findall(name)}
        if not parts & NOT_SIDE:
            found |= parts & SIDE_NAMES
    return found


def _is_side(tag: str, attributes: dict[str, str], in_article: bool = False) -> bool:
    """True for menus, headers, footers, sidebars, notices, adverts, forms and reader comments.

    A header inside an article is its headline, and other doubtful names there don't settle it.
    """
    own = {"header"} if in_article else set()
    if tag in SIDE_TAGS - own or attributes.get("role", "").lower() in SIDE_ROLES:
        return True
    return bool(_side_names(tag, attributes) - (DOUBTFUL_NAMES if in_article else set()))


def _is_content(attributes: dict[str, str]) -> bool:
    """True for elements whose role, class or id says that they hold an article."""
    if attributes.get("role", "").lower() in ("main", "article"):
        return True
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()
    return any(CONTENT_NAMES.intersection(re.findall(r"[a-z]+", name)[-1:]) for name in names.split())


def whole_article(path: str) -> str:
    """The outermost article at or around ``path``, or else the main element or content container there."""
    parts = path.split("/")
    for kind in WHOLE:
        for i, part in enumerate(parts):
            if kind.match(part):
                return "/".join(parts[:i + 1])
    return path


def blocks(page: str, by_name: bool = True) -> tuple[list[Block], list[str]]:
    """Text blocks outside side elements, and the generalised path of each container.

    A path is the tags and classes of an element and all containers around it,
    without digits (html and body without classes), so that pages of one template share it; * stands after
    containers that are named as content. ``by_name``: class
    names and ids tell side elements too, not only tags and roles. An element
    in an article whose name is doubtful stays if it holds more than the rest of the article.
    """
    found: list[Block] = []
    paths: list[str] = []
    open_: list[tuple[str, int | None, bool]] = []  # tag, number of the container, side element
    doubts: list[tuple[int, int]] = []  # depth of a doubtful element, the container around it
    doubt: int | None = None
    text: list[str] = []
    linked = at = links = sides = 0

    def end_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            headline = any(tag in HEADLINES for tag, _, _ in open_[-2:])
            found.append(Block(joined, tuple(c for _, c, _ in open_ if c is not None), linked, headline, doubt))
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal sides, doubt
        if doubt is not None and depth <= doubts[doubt][0]:
            doubt = None
        sides -= sum(side for _, _, side in open_[depth:])
        del open_[depth:]

    for match in MARKUP.finditer(page):
        if match.start() > at and not sides:
            text.append(page[at:match.start()])
            linked += (match.start() - at) * bool(links)
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag or tag in INLINE:
            links = max(0, links + (-1 if match[2] else 1)) if tag == "a" else links
            continue
        end_block()
        links = 0
        if match[2]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in VOID:
            continue
        if open_ and (open_[-1][0] == "p" or open_[-1][0] == tag and tag in SIBLINGS):
            close(len(open_) - 1)
        attributes = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(match[4])} if match[4] else {}
        above = next((paths[c] for _, c, _ in reversed(open_) if c is not None), "")
        in_article = "/article" in above or "*" in above
        side = _is_side(tag, attributes if by_name else {}, in_article)
        if by_name and in_article and not side and doubt is None and _side_names(tag, attributes) - {"header"}:
            doubt = len(doubts)
            doubts.append((len(open_), next(c for _, c, _ in reversed(open_) if c is not None)))
        number = None
        if tag in CONTAINERS:
            number = len(paths)
            names = [] if tag in ("html", "body") else sorted(re.sub(r"[\d/*]+", "", attributes.get("class", "")).lower().split())
            mark = "*" if tag not in ("html", "body") and _is_content(attributes) else ""
            paths.append(f"{above}/{'.'.join([tag, *names])}{mark}")
        open_.append((tag, number, side))
        sides += side
    if not sides:
        text.append(page[at:])
    end_block()
    if doubts:
        own, rest = [0] * len(doubts), [0] * len(doubts)
        for block in found:
            if block.doubt is not None:
                own[block.doubt] += len(block.text)
        for i, (_, around) in enumerate(doubts):
            rest[i] = sum(len(b.text) for b in found if b.doubt is None and around in b.containers)
        found = [b for b in found if b.doubt is None or own[b.doubt] > rest[b.doubt]]
    return found, paths


def best_container(found: list[Block], paths: list[str]) -> str | None:
    """The path of the whole article around the container with the most text outside links.

    Containers further out count half each. Headlines, intros and sections
    beside that container belong to the article too. Links count against a container, except
    in an article, which may be a list of them.
    """
    scores = [0.0] * len(paths)
    for block in found:
        weight = max(len(block.text) - 2.0 * block.linked, len(block.text) / 20)
        if block.containers and ARTICLE.search(paths[block.containers[-1]]):
            weight = float(len(block.text))
        for number in reversed(block.containers):
            scores[number] += weight
            weight /= 2
    return whole_article(paths[max(range(len(paths)), key=lambda i: (scores[i], -i))]) if any(scores) else None


def _with_surroundings(found: list[Block], paths: list[str], chosen: set[int]) -> list[Block]:
    """Blocks in the ``chosen`` containers, and what stands beside them in the main element around them.

    That is a headline, intro or note of the article. Where links or another article
    stand there too, only headlines above the first chosen block are taken.
    """
    first = next(i for i, b in enumerate(found) if chosen.intersection(b.containers))
    around = {c for c in found[first].containers if re.search(r"/main\b[^/]*$", paths[c])} - chosen
    beside = [b for b in found if around.intersection(b.containers) and not chosen.intersection(b.containers)]
    plain = all(2 * b.linked <= len(b.text) and not any("/article" in paths[c] for c in b.containers) for b in beside)
    return [b for i, b in enumerate(found) if chosen.intersection(b.containers)
            or around.intersection(b.containers) and (plain or b.headline and i < first and not b.linked)]


def main_text(page: str | None, path: str | None = None) -> str:
    """Text of the containers at ``path``, or of the page's own best container where it has none there."""
    for by_name in (True, False):
        found, paths = blocks(page or "", by_name)
        for wanted in (path, best_container(found, paths)):
            chosen = {i for i, p in enumerate(paths) if p == wanted}
            if any(chosen.intersection(b.containers) for b in found):
                return " ".join(b.text for b in _with_surroundings(found, paths, chosen))
        if found:
            return " ".join(b.text for b in found)
    return ""


def host(url: str) -> Column:
    """Host of a web address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_containers(pages: DataFrame) -> DataFrame:
    """host and path: the container that most pages of each host have as their best, the least of equals."""

    @F.pandas_udf("string")
    def best(page: pd.Series) -> pd.Series:
        return pd.Series([best_container(*blocks(p or "")) for p in page], dtype=object)

    votes = pages.select(host("url").alias("host"), best("html").alias("path")).where("path is not null")
    votes = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("n"), F.col("path"))).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any other columns) with text: their main text, blocks joined by one space.

    Pages without a host share one vote. A null or empty page has empty text; a
    column already called text is replaced.
    """
    @F.pandas_udf("string")
    def extracted(page: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, w) for p, w in zip(page, path)], dtype=object)

    winners = stored(host_containers(pages), "host-containers").select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    kept = [F.col(c) for c in pages.columns if c.lower() != "text"]
    return pages.join(winners, host("url") == F.col("_host"), "left").select(*kept, extracted("html", "_path").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
