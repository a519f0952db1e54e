"""Document fingerprints by Order MinHash, which react to edits and to reordering.

A text is seen as the set of its runs of ``RUN_WORDS`` words, each numbered by how often it occurred before.
A hash deals these numbered runs into bins, and each bin selects its ``PICKED`` smallest. The selected runs
are put back into their order in the text and hashed as one tuple. Two texts agree on a bin only if the same
runs are selected in the same order, so likeness falls with the edit distance, not only with shared words.

All steps are expressions on arrays within one row: a text of any length stays in its task, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_WORDS = 3
PICKED = 2
#: Bits of a hash that name its bin: 64 bins.
_BIN_BITS = 6
#: Low bits of a packed number that hold the position in the text.
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1
_TUPLE_BITS = 26


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _bin(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - _BIN_BITS)


def _numbered_runs(words: Column) -> Column:
    """Hash and position of the run at each word, packed so that they sort by hash, then by occurrence."""
    return F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, RUN_WORDS)])
                       .bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("bigint").bitwiseAND(F.lit(_PLACE))))


def _smallest_per_bin(runs: Column) -> Column:
    return F.filter(runs, lambda run, i: (i < PICKED) | (_bin(F.get(runs, i - PICKED)) != _bin(run)))


def _ordered_tuples(picked: Column) -> Column:
    """One number per used bin: the bin, and the hash of its runs in text order."""
    def of(run: Column, i: Column) -> Column:
        same = [F.when(_bin(F.get(picked, i + k)) == _bin(run), F.get(picked, i + k)) for k in range(1, PICKED)]
        in_text_order = F.array_sort(F.array(*[
            F.struct(r.bitwiseAND(F.lit(_PLACE)).alias("place"), F.shiftright(r, _PLACE_BITS).alias("run")) for r in (run, *same)]))
        text = F.xxhash64(F.transform(in_text_order, lambda r: r["run"]))
        first = (i == 0) | (_bin(F.get(picked, i - 1)) != _bin(run))
        return F.when(first, F.shiftleft(_bin(run), _TUPLE_BITS).bitwiseOR(text.bitwiseAND(F.lit((1 << _TUPLE_BITS) - 1))))
    return F.filter(F.transform(picked, of), lambda t: t.isNotNull())


def order_minhash(text: Column) -> Column:
    """Fingerprint of the whole text as an array of bigint, one per used bin; empty without words.

    Words are split at ASCII white space. NULL counts as empty. Equal texts have equal fingerprints.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _bind(words, lambda w: _bind(F.sort_array(_numbered_runs(w)), lambda r: _bind(_smallest_per_bin(r), _ordered_tuples)))


def fingerprint_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text, eight digits per used bin."""
    return F.array_join(F.transform(fingerprint, lambda t: F.lower(F.lpad(F.hex(t), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either fingerprint on which both agree: 0 to 1, and 1 if both are empty."""
    used = F.size(F.array_distinct(F.transform(F.concat(a, b), lambda t: F.shiftright(t, _TUPLE_BITS))))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)
