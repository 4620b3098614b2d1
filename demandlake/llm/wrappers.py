"""Main text of web pages, found with wrappers inferred from all pages of a host.

A page is a stream of tags and texts. Repetitions within it fold into repeated groups. The
streams of a host are aligned one after the other: tags that only some have become optional,
texts that differ become slots. The result is a regular expression without alternatives, the
wrapper. A text that stays the same on every page of a host belongs to the template, such as
a notice, and is left out; the slots outside menus, adverts and the like hold the main text.
Only pages on ``SUBJECTS`` different subjects show what is template, so copies of one article
keep it. A page that has text in an article gives only that; other pages of the same host are
not bound by it.

Every task aligns the pages that it reads, so only wrappers are exchanged, never whole hosts.

Null pages are empty and give no text. Pages without a host share one wrapper. Pages that
repeat are read each. An empty table gives no rows. Further columns are kept.
"""

from __future__ import annotations

import html
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cache, reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from demandlake.session import cut_lineage

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = set("a abbr b bdi bdo big br cite code data dfn em font i kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text, and words in class, id or role that mark such parts.
_ASIDE_TAGS = set("head title nav header footer aside form button select dialog menu".split())
_ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer footer header menu nav navbar navigation newsletter notice popup promo related search share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_MAIN_TAGS = {"article", "main"}

#: Pages with different main texts that a host must have before what they share counts as template.
SUBJECTS = 10
#: Different page structures that a task holds before it aligns them.
_HELD = 5000
#: Wrappers up to this size in all are sent to every task; beyond it pages and wrappers are exchanged by host.
_BROADCAST_BYTES = 32 << 20

Token = str | tuple  # a tag, a slot "#path", or a group (mark, tokens)


@dataclass
class Wrapper:
    """Tokens; for each, the digests of the texts in its slots (None: they differ); and digests of main texts of some pages."""

    tokens: list[Token]
    texts: list[tuple]
    subjects: list[bytes]


def _signature(name: str, attributes: str) -> str:
    """An element with the words of its class, id and role, numbers left out."""
    stated = " ".join(x or y or z for x, y, z in _NAMED.findall(attributes)) if "=" in attributes else ""
    words = [w for w in re.split(r"[^a-z]+", stated.lower()) if w]
    return ".".join([name, *sorted(set(words))])


def read_page(page: str) -> Iterator[tuple[str, str, bool]]:
    """Tags and texts in page order: token, text (empty for tags), and whether a block ends there."""
    path: list[str] = []
    at = 0

    def slot() -> str:
        return "#" + ">".join(dict.fromkeys(path))

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            yield slot(), page[at : found.start()], False
        at = found.end()
        if not found[3]:
            continue
        name = found[3].lower()
        if found[2]:
            names = [part.split(".", 1)[0] for part in path]
            if name in names:
                del path[len(names) - 1 - names[::-1].index(name) :]
            yield "/" + name, "", name not in _INLINE
            continue
        signature = _signature(name, found[4])
        if name not in _EMPTY and not found[4].endswith("/"):
            if name == "p" and "p" in (open_ := [part.split(".", 1)[0] for part in path]):
                del path[len(open_) - 1 - open_[::-1].index("p") :]  # a paragraph ends the one before
            path.append(signature)
        yield signature, "", name not in _INLINE
    if at < len(page):
        yield slot(), page[at:], False


def _common(one: Iterable, other: Iterable) -> tuple:
    return tuple(a if a == b else None for a, b in zip(one, other, strict=True))


def fold(tokens: list[Token], texts: list[tuple], longest: int = 12) -> tuple[list[Token], list[tuple]]:
    """The stream with every run of equal neighbouring groups in place of one repeated group."""
    out: list[Token] = []
    held: list[tuple] = []
    for token, text in zip(tokens, texts, strict=True):
        out.append(token)
        held.append(text)
        again = True
        while again:
            again = False
            for size in range(1, min(longest, len(out) - 1) + 1):
                tail = tuple(out[-size:])
                if out[-size - 1] == ("+", tail):
                    held[-size - 1 :] = [_common(held[-size - 1], sum(held[-size:], ()))]
                    del out[-size:]
                    again = True
                elif size > 1 and len(out) >= 2 * size and tuple(out[-2 * size : -size]) == tail and tail[0] != "+":
                    held[-2 * size :] = [_common(sum(held[-2 * size : -size], ()), sum(held[-size:], ()))]
                    out[-2 * size :] = [("+", tail)]
                    again = True
                if again:
                    break
    return out, held


def _optional(token: Token) -> bool:
    return isinstance(token, tuple) and token[0] == "?"


def align(one: Wrapper, other: Wrapper) -> Wrapper:
    """A wrapper that covers both: tokens that only one has become optional, texts that differ become slots."""
    subjects = sorted({*one.subjects, *other.subjects})[:SUBJECTS]
    if one.tokens == other.tokens:
        return Wrapper(one.tokens, [_common(*both) for both in zip(one.texts, other.texts, strict=True)], subjects)
    tokens: list[Token] = []
    texts: list[tuple] = []
    bare = [[t[1] if _optional(t) else t for t in side.tokens] for side in (one, other)]
    for kind, a, b, c, d in SequenceMatcher(None, *bare, autojunk=False).get_opcodes():
        if kind == "equal":
            tokens += [x if _optional(x) else y for x, y in zip(one.tokens[a:b], other.tokens[c:d], strict=True)]
            texts += [_common(*both) for both in zip(one.texts[a:b], other.texts[c:d], strict=True)]
            continue
        for part in (one.tokens[a:b], other.tokens[c:d]):
            tokens += [t if _optional(t) else ("?", t) for t in part]
        texts += one.texts[a:b] + other.texts[c:d]
    return Wrapper(tokens, texts, subjects)


def align_all(wrappers: Iterable[Wrapper]) -> Wrapper:
    """One wrapper for all, the shortest first; their order does not matter."""
    return reduce(align, sorted(wrappers, key=lambda w: (len(w.tokens), repr(w.tokens), repr(w.texts))))


def slots(tokens: list[Token] | tuple) -> Iterator[str]:
    """All text slots of a wrapper, those in groups included."""
    for token in tokens:
        if isinstance(token, tuple):
            mark, held = token
            yield from slots(held if mark == "+" else (held,))
        elif token.startswith("#"):
            yield token


@cache
def _is_main(slot: str) -> bool:
    parts = [part.split(".") for part in slot[1:].split(">") if part]
    return not any(n in _ASIDE_TAGS or _ASIDE_WORDS.intersection(words) for n, *words in parts if n not in ("html", "body"))


def main_slots(wrapper: Wrapper) -> list[str]:
    """The slots that can hold main text: those in no part set aside."""
    return [slot for slot in dict.fromkeys(slots(wrapper.tokens)) if _is_main(slot)]


def _digest(text: str) -> bytes:
    return blake2b(" ".join(text.split()).encode("utf-8", "replace"), digest_size=8).digest()


def _placed(slot: str, digest: bytes) -> str:
    return f"{slot} {digest.hex()}"


def template_texts(wrapper: Wrapper) -> list[str]:
    """Slot and digest of the texts that every page has in the same place, if the pages have different subjects."""
    if len(wrapper.subjects) < SUBJECTS:
        return []
    fixed = [
        _placed(slot, text)
        for token, texts in zip(wrapper.tokens, wrapper.texts, strict=True) if not _optional(token)
        for slot, text in zip(slots([token]), texts, strict=True) if text is not None and _is_main(slot)
    ]
    return list(dict.fromkeys(fixed))


def in_article(slots: set[str]) -> set[str]:
    """The slots inside an article or main element."""
    return {slot for slot in slots if any(part.split(".", 1)[0] in _MAIN_TAGS for part in slot[1:].split(">"))}


def main_text(
    page: str, main: set[str], article: set[str] | frozenset[str] = frozenset(), template: set[str] | frozenset[str] = frozenset()
) -> str:
    """The text in the main slots, or only in those of an article if the page has text there, without that of the template.

    One line for each block, single spaces within.
    """
    tokens = list(read_page(page))
    if template:
        tokens = [
            (token, "" if text and token in main and _placed(token, _digest(text)) in template else text, ends)
            for token, text, ends in tokens
        ]
    if any(token in article and html.unescape(text).strip() for token, text, _ in tokens):
        main = article
    blocks, block = [], []
    for token, text, ends in tokens:
        if text and token in main:
            block.append(text)
        elif ends:
            blocks.append("".join(block))
            block = []
        elif token == "br":
            block.append(" ")
    lines = [" ".join(html.unescape(text).split()) for text in [*blocks, "".join(block)]]
    return "\n".join(line for line in lines if line)


def wrapper_of(page: str) -> Wrapper:
    """The wrapper of a single page. Its subject is the longest of its main texts."""
    stream = [(token, text) for token, text, _ in read_page(page) if not text or text.strip()]
    texts = [(_digest(text),) if text else () for _, text in stream]
    main = [(len(text), digest) for (token, text), digest in zip(stream, texts, strict=True) if text and _is_main(token)]
    return Wrapper(*fold([token for token, _ in stream], texts), list(max(main)[1]) if main else [])


def _packed(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
    packed = [pickle.dumps((w.tokens, w.texts, w.subjects)) for w in wrappers.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(packed, pa.binary())], ["host", "wrapper"])


def _of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A wrapper for each host among the pages of a task. Pages of one structure are merged as they come."""
    known: dict[tuple, Wrapper] = {}

    def aligned() -> pa.RecordBatch:
        hosts: dict[str, list[Wrapper]] = {}
        for (host, _), wrapper in known.items():
            hosts.setdefault(host, []).append(wrapper)
        known.clear()
        return _packed({host: align_all(wrappers) for host, wrappers in hosts.items()})

    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("page"), strict=True):
            wrapper = wrapper_of(page.as_py() or "")
            if wrapper.tokens:
                key = host, tuple(wrapper.tokens)
                known[key] = align(known[key], wrapper) if key in known else wrapper
            if len(known) >= _HELD:
                yield aligned()
    yield aligned()


def _merged(table: pa.Table) -> tuple[str, Wrapper]:
    return table["host"][0].as_py(), align_all(Wrapper(*pickle.loads(packed)) for packed in table["wrapper"].to_pylist())


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, its main ``slots`` and the ``template`` texts, from the columns ``host`` and ``page``."""

    def some(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_packed(dict([_merged(table)]))])

    def all_of_host(table: pa.Table) -> pa.Table:
        host, wrapper = _merged(table)
        lists = [pa.array([found], pa.list_(pa.string())) for found in (main_slots(wrapper), template_texts(wrapper))]
        return pa.table([pa.array([host]), *lists], ["host", "slots", "template"])

    partial = pages.mapInArrow(_of_pages, "host string, wrapper binary").withColumn("part", F.spark_partition_id() % 64)
    partial = partial.groupBy("host", "part").applyInArrow(some, "host string, wrapper binary")
    return partial.groupBy("host").applyInArrow(all_of_host, "host string, slots array<string>, template array<string>")


def extract_main_text(pages: DataFrame, *, url: str = "url", page: str = "html", name: str = "text") -> DataFrame:
    """The pages with their main text in place of their source."""
    others = [field for field in pages.schema if field.name != page]
    names = [field.name for field in others]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[str, tuple[set[str], set[str], set[str]]] = {}
            texts = []
            columns = [batch.column("_host").to_pylist(), *[batch.column(c) for c in (page, "_slots", "_template")]]
            for host, source, main, template in zip(*columns, strict=True):
                if host not in known:
                    chosen = set(main.as_py() or [])
                    known[host] = chosen, in_article(chosen), set(template.as_py() or [])
                texts.append(main_text(source.as_py() or "", *known[host]))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(texts, pa.string())], [*names, name])

    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/]*//([^/?#]*)", 1))
    wrappers = cut_lineage(infer_wrappers(pages.select(host.alias("host"), F.col(page).alias("page"))))
    size = wrappers.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    wrappers = wrappers.select(*[F.col(c).alias("_" + c) for c in wrappers.columns])
    if size <= _BROADCAST_BYTES:
        wrappers = F.broadcast(wrappers)
    return pages.withColumn("_host", host).join(wrappers, "_host", "left").mapInArrow(read, StructType(others).add(name, StringType()))
