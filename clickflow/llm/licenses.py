"""License notices in texts, found by MinHash over windows and verified exactly.

Templates are short notices, the headers that licenses recommend for files, and full texts.
A text's words form shingles; overlapping windows of them are compared with each template
by MinHash. Windows are as long as the template needs, and there are enough bands of one
hash for a window that holds a template to meet it with the probability ``CERTAINTY``. A
window that meets a template is checked exactly: it counts if it contains the least share of
the template's shingles. Where templates that resemble each other are found at one place,
the one with the most shingles there stays.

Defined cases: null and empty texts and those of fewer words than a shingle have no
notices; repeated rows get equal results; an empty table gives an empty table; other columns
pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import map_texts, text_or_empty
from clickflow.llm.rolling import RollingHash, buffer_parts, mixed, text_buffer

#: Short notices by which works name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0.",
}
#: Full texts and recommended headers, in a file each that is named for the license.
_TEXTS = Path(__file__).parent / "license_texts"
CERTAINTY = 0.999
_PART_BYTES = 1 << 20

#: Letters and digits make words, as do all bytes beyond ASCII; capitals count as small.
_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[65:91] += 32
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)]) & (np.arange(256) != 0)


def license_templates() -> dict[str, list[str]]:
    """The templates of each license: short notice, header and full text, where it has them."""
    templates = {name: [notice] for name, notice in NOTICES.items()}
    for path in sorted(_TEXTS.glob("*/*.txt")):
        templates.setdefault(path.stem, []).append(path.read_text(encoding="utf-8"))
    return templates


def word_shingles(
    data: np.ndarray, size: int, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, where each begins and ends, and its text.

    ``texts`` holds the offsets in ``data`` at which texts begin, and the end of the last.
    """
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    begins[texts], stops[texts] = inside[1:][texts], inside[:-1][texts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    words = RollingHash(_SMALL[data]).spans(starts, ends)
    n = max(0, len(words) - size + 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(size):
        shingles = mixed(shingles * np.uint64(3) + words[i : i + n])
    starts, ends = starts[:n], ends[size - 1 :] if n else ends[:0]
    text = np.searchsorted(texts, starts, "right") - 1
    whole = ends <= texts[text + 1] if n else np.zeros(0, bool)
    return shingles[whole], starts[whole], ends[whole], text[whole]


def _copies(values: np.ndarray, places: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
    """(first place, last place, distinct values) of each copy of a template in a window.

    A copy is the shortest stretch with all values that the window has; others may stand
    before and after it.
    """
    parts = [(0, len(values))]
    while parts:
        low, high = parts.pop()
        distinct = len(np.unique(values[low:high]))
        if not distinct or distinct < least:
            continue
        counts: dict[int, int] = {}
        begin, best = low, (low, high - 1)
        for end, value in enumerate(values[low:high].tolist(), low):
            counts[value] = counts.get(value, 0) + 1
            while counts[first := int(values[begin])] > 1:
                counts[first] -= 1
                begin += 1
            if len(counts) == distinct and places[end] - places[begin] < places[best[1]] - places[best[0]]:
                best = begin, end
        yield int(places[best[0]]), int(places[best[1]]), distinct
        parts += [(low, best[0]), (best[1] + 1, high)]


class Templates:
    """Templates by length, with the windows and bands that find them."""

    def __init__(self, templates: list[tuple[str, np.ndarray]], share: float):
        self.names, self.share = [name for name, _ in templates], share
        self.shingles = [np.unique(shingles) for _, shingles in templates]
        #: Per step, its templates and bands. Windows of two steps hold every template
        #: whole, with room for what was added to it.
        self.groups: dict[int, tuple[np.ndarray, int]] = {}
        steps = np.array([1 << int(len(shingles) / share).bit_length() for _, shingles in templates])
        for step in np.unique(steps).tolist():
            members = np.flatnonzero(steps == step)
            sizes = [len(self.shingles[i]) for i in members]
            least = min(share * n / (2 * step + (1 - share) * n) for n in sizes)
            self.groups[step] = members, math.ceil(math.log(1 - CERTAINTY) / math.log(1 - least))
        bands = max(bands for _, bands in self.groups.values())
        self.factors = np.random.default_rng(3).integers(1, 2**63, bands, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.smallest = np.array([[self._hashed(s, f).min() for f in self.factors] for s in self.shingles])
        #: Whether most of one template is in another, so that copies of that resemble it.
        self.within = np.array([[2 * np.isin(a, b).sum() > len(a) for b in self.shingles] for a in self.shingles])
        self.within |= np.array([[a == b for b in self.names] for a in self.names])

    @staticmethod
    def _hashed(shingles: np.ndarray, factor: np.uint64) -> np.ndarray:
        product = shingles * factor
        return product ^ (product >> np.uint64(29))

    def find(self, shingles: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(template, first shingle, last shingle, distinct shingles) of each notice.

        ``text`` tells the text of each shingle. Windows begin anew with each text.
        """
        if not len(shingles):
            return
        firsts = np.flatnonzero(np.diff(text, prepend=-1))
        sizes = np.diff(firsts, append=len(text))
        levels, finer = [], np.arange(len(shingles))
        for step, (members, bands) in self.groups.items():
            counts = -(-sizes // step)
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(firsts, counts) + step * nth
            follows = nth[1:] > 0
            met = np.zeros((len(members), len(starts)), bool)
            # Steps are powers of two, so those of one size are made up of smaller ones.
            levels.append((np.searchsorted(finer, starts), starts, follows, members, bands, met))
            finer = starts
        for band, factor in enumerate(self.factors):
            least = self._hashed(shingles, factor)
            for cuts, _, follows, members, bands, met in levels:
                least = np.minimum.reduceat(least, cuts)
                if band < bands:
                    window = least.copy()
                    np.minimum(least[:-1], least[1:], out=window[:-1], where=follows)
                    for i, smallest in enumerate(self.smallest[members, band]):
                        met[i] |= window == smallest
        ends = np.repeat(firsts + sizes, sizes)
        for step, (_, starts, _, members, _, met) in zip(self.groups, levels, strict=True):
            for member, nth in np.argwhere(met):
                template, begin = int(members[member]), starts[nth]
                window = shingles[begin : min(begin + 2 * step, ends[begin])]
                places = np.flatnonzero(np.isin(window, self.shingles[template]))
                needed = self.share * len(self.shingles[template])
                for first, last, distinct in _copies(window[places], places, needed):
                    yield template, int(begin + first), int(begin + last), distinct

    def without_overlaps(self, found: list[tuple[int, int, int, int]]) -> list[dict]:
        """Of what was found of one notice, by several windows or templates, the most complete.

        ``found`` holds (template, start, end, distinct shingles).
        """
        shares = {f: f[3] / len(self.shingles[f[0]]) for f in found}
        kept: list[tuple[int, int, int, int]] = []
        for f in sorted(shares, key=lambda f: (-f[3], -shares[f], f[1:3], self.names[f[0]])):
            if all(f[2] <= k[1] or k[2] <= f[1] or not self.within[f[0], k[0]] for k in kept):
                kept.append(f)
        rows = sorted((f[1], f[2], self.names[f[0]], shares[f]) for f in kept)
        return [{"license": n, "start": a, "end": b, "share": s} for a, b, n, s in rows]


def find_notices(
    docs: DataFrame,
    notices: dict[str, str | list[str]] | None = None,
    shingle: int = 5,
    share: float = 0.8,
    text_col: str = "text",
    out: str = "notices",
) -> DataFrame:
    """``docs`` with an array of (license, start, end, share) as the last column.

    ``start`` and ``end`` are byte offsets in the text's UTF-8 form. ``notices`` maps names
    to a template or several, which must have ``shingle`` words at least; without it,
    they are those of ``license_templates``.
    """
    templates = []
    for name, texts in sorted((license_templates() if notices is None else notices).items()):
        for text in [texts] if isinstance(texts, str) else texts:
            data = np.frombuffer(text.encode(), np.uint8)
            shingles = word_shingles(data, shingle, np.array([0, len(data)]))[0]
            if not len(shingles):
                raise ValueError(f"the notice {name} has fewer than {shingle} words")
            templates.append((name, shingles))
    known = Templates(templates, share)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column(1))
            found = [[] for _ in range(batch.num_rows)]
            for first, last in buffer_parts(starts, _PART_BYTES):
                at = starts[first]
                bounds = starts[first : last + 1] - at
                shingles, begins, ends, text = word_shingles(data[at : starts[last]], shingle, bounds)
                for template, a, b, distinct in known.find(shingles, text):
                    own = text[a]
                    found[first + own].append((template, int(begins[a] - bounds[own]), int(ends[b] - bounds[own]), distinct))
            notices = [known.without_overlaps(own) for own in found]
            kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("share", pa.float64())]))
            yield pa.record_batch([batch.column(0), pa.array(notices, kind)], names=["row", "notices"])

    kept = F.struct(*[name for name in docs.columns if name != out])
    rows = docs.select(kept.alias("row"), text_or_empty(text_col).alias("text"))
    result = map_texts(
        rows,
        scan,
        f"row {rows.schema['row'].dataType.simpleString()}, "
        "notices array<struct<license:string,start:int,end:int,share:double>>",
    )
    return result.select("row.*", F.col("notices").alias(out))
