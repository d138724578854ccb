"""Language identification by cross-parsing against labelled reference text.

Each language has a reference text and its suffix automaton. A document is cut
into the longest phrases that occur in a reference; text in the reference's own
language needs few long phrases, other text needs many short ones. The language
with the lowest phrase cost (phrases x log2(reference length) per symbol) wins.

Letters are compared in lower case and every run of other characters counts as
one blank. A letter that a reference lacks counts as two phrases. Phrases end at segment borders (every ``SEGMENT`` symbols), for all
languages alike, so that the segments of a batch are parsed side by side.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from .batches import add_columns

ship_by_value(__name__)

UNDETERMINED = "und"
SEGMENT = 256
BLANK, OTHER = 0, 1


def reference_texts(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    documents: int = 200, chars: int = 24_000) -> dict[str, str]:
    """Reference text per language from a bounded sample of labelled rows.

    At most ``documents`` different texts of each language are drawn by a hash of the
    text. Of these, the shortest are taken whole, as many as fit into ``chars``
    characters, and one in any case. Rows without text or label are skipped. An empty
    table gives no languages.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")) \
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text"))
    # Copies share a hash and are drawn together, so the share is one of different texts, not of rows.
    different = rows.groupBy("lang", "draw").agg(F.max(F.length("text")).alias("size"))
    counts = {r["lang"]: r["n"] for r in different.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    # Keep about eight times the texts needed before ranking, so that no language is ranked as a whole.
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items()
                                        for x in (k, min(1.0, 8 * documents / n))]), F.col("lang"))
    by_size = Window.partitionBy("lang").orderBy("size", "draw")
    chosen = (different.filter((F.col("draw") / F.lit(2.0 ** 64) + 0.5) <= share)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
              .filter(F.col("rank") <= documents)
              .withColumn("total", F.sum("size").over(by_size)).withColumn("rank", F.row_number().over(by_size))
              .filter((F.col("total") <= chars) | (F.col("rank") == 1)).select("lang", "draw"))
    texts = (rows.join(F.broadcast(chosen), ["lang", "draw"])  # at most ``documents`` rows for each language
             .groupBy("lang", "draw").agg(F.min("text").alias("text")).orderBy("lang", "draw").collect())
    found: dict[str, list[str]] = {}
    for r in texts:
        found.setdefault(r["lang"], []).append(r["text"])
    return {name: "\n".join(parts) for name, parts in found.items()}


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for s in symbols:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and s not in step[p]:
            step[p][s] = new
            p = link[p]
        if p >= 0:
            q = step[p][s]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(s) == q:
                    step[p][s] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


def build_parser(references: dict[str, str]) -> dict:
    """Tables that parse text against every reference at once.

    ``symbol`` maps code points to symbols: one for all but letters, one for each
    letter of the references, and one that matches nothing for letters they lack. A
    step reads the two digits of a symbol to the base ``base``, so that the tables stay
    small for scripts with thousands of letters: ``enter[state + first digit]`` leads to
    a row of ``leave``, whose entry for the second digit holds four times the next
    state, plus the number of phrases that begin there.
    """
    low = {k: v.lower() for k, v in references.items()}
    alphabet = [int(c) for c in np.unique(_code_points("".join(low.values()))) if chr(c).isalpha()]
    symbol = np.fromiter((OTHER if chr(i).isalpha() else BLANK for i in range(0x110000)), np.int32, 0x110000)
    symbol[alphabet] = np.arange(2, 2 + len(alphabet))
    base = int(np.ceil(np.sqrt(2 + len(alphabet))))
    enter, leave, starts, bits, states, rows = [], [], [], [], 0, 0
    for text in low.values():
        seq = _without_repeated_blanks(symbol[_code_points(text)])[0]
        step = suffix_automaton(seq.tolist())
        source = np.repeat(np.arange(len(step)), [len(x) for x in step])
        read = np.fromiter((s for x in step for s in x), np.int64, len(source))
        target = (np.fromiter((j for x in step for j in x.values()), np.int64, len(source)) + states) * base * 4
        # Where no phrase goes on, the next one begins with the symbol just read. A symbol that the
        # reference lacks is a phrase of its own and counts twice, for it has to be spelled out; behind
        # it, as at the start, any symbol begins a phrase.
        start = (states + len(step)) * base
        anew = np.full(base * base, start * 4 + 2)
        anew[read[source == 0]] = target[source == 0] + 1
        anew = anew.reshape(base, base)
        pairs, row = np.unique(source * base + read // base, return_inverse=True)
        table = np.concatenate([anew, anew[pairs % base]])
        table[base + row, read % base] = target
        first = np.tile(np.arange(base), len(step) + 1)
        first[pairs] = base + np.arange(len(pairs))
        enter.append((first + rows) * base)
        leave.append(table.ravel())
        starts.append(start)
        bits.append(np.log2(max(2, len(seq))))
        states, rows = states + len(step) + 1, rows + len(table)
    kind = np.int32 if max(states * 4, rows) * base < 1 << 31 else np.int64
    return {"symbol": symbol, "base": base, "enter": np.concatenate(enter).astype(kind),
            "leave": np.concatenate(leave).astype(kind), "starts": np.array(starts, kind), "bits": np.array(bits)}


def phrase_costs(texts: list[str | None], parser: dict) -> tuple[np.ndarray, np.ndarray]:
    """Phrase cost of each text in each language, and whether the text has a letter."""
    low = [(t or "").lower() for t in texts]
    symbols, kept = _without_repeated_blanks(parser["symbol"][_code_points("\n".join(["", *low, ""]))])
    # Each text begins with the line break before it, and the one behind it marks its end, also where blanks merge.
    ends = kept[np.cumsum([len(t) + 1 for t in low])] - 1
    begins = np.concatenate([[0], ends[:-1]])
    sizes = ends - begins
    parts = np.maximum(1, -(-sizes // SEGMENT))
    owner = np.repeat(np.arange(len(low)), parts)
    offset = begins[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT
    length = np.minimum(SEGMENT, ends[owner] - offset)
    order = np.argsort(-length, kind="stable")
    offset, length = offset[order], length[order]
    languages = len(parser["starts"])
    high, digit = (x.astype(np.int32) for x in np.divmod(symbols, parser["base"]))
    state = np.repeat(parser["starts"][:, None], len(owner), 1)
    phrases = np.zeros((languages, len(owner)), np.int32)
    for t in range(int(length[0]) if len(length) else 0):
        n = int(np.searchsorted(-length, -t, "left"))  # segments longer than t come first
        at = offset[:n] + t
        move = parser["leave"].take(parser["enter"].take(state[:, :n] + high[at]) + digit[at])
        phrases[:, :n] += move & 3
        state[:, :n] = move >> 2
    total = np.stack([np.bincount(owner[order], p, len(low)) for p in phrases], 1) if languages else \
        np.zeros((len(low), 0))
    letters = np.add.reduceat(np.append(symbols != BLANK, False), np.minimum(begins, len(symbols))) * (sizes > 0)
    return total * parser["bits"] / np.maximum(1, sizes)[:, None], letters > 0


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _without_repeated_blanks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols without blanks that follow a blank, and how many are kept up to each place."""
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != BLANK) | (symbols[:-1] != BLANK)
    return symbols[keep], np.cumsum(keep)


def identify_language(docs: DataFrame, references: dict[str, str], text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``phrase_cost`` to every row.

    ``score`` is the winner's lead, 1 - cost / second-best cost (1 when only one
    language was learned); ``phrase_cost`` is the winner's cost in bits per
    symbol. Equal costs go to the first language by name. Null text, text
    without a letter, and every text when nothing was learned, gives ``und`` with
    score 0 and null cost. Rows are neither dropped nor merged; columns with the
    added names are replaced.
    """
    names = sorted(references)
    # The broadcast value lives as long as a Python worker, which builds its tables in it once.
    shared = docs.sparkSession.sparkContext.broadcast({"references": {k: references[k] for k in names}})

    def compute(values: list) -> list:
        if not names:
            return [[UNDETERMINED] * len(values), [0.0] * len(values), [None] * len(values)]
        state = shared.value
        if "parser" not in state:
            state["parser"] = build_parser(state["references"])
        costs, letters = phrase_costs(values, state["parser"])
        ranked = np.sort(costs, 1)
        best = ranked[:, 0]
        score = 1 - best / np.maximum(ranked[:, 1], 1e-9) if len(names) > 1 else np.ones(len(values))
        winner = np.argmin(costs, 1)
        return [[names[w] if ok else UNDETERMINED for w, ok in zip(winner, letters)],
                np.where(letters, np.clip(score, 0, 1), 0.0),
                [float(b) if ok else None for b, ok in zip(best, letters)]]

    return add_columns(docs, text, "lang_pred string, score double, phrase_cost double", compute, keep)
