"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CLASHING_COLUMNS = "row content digest owner tag node root count size score kept position values rank origin spans".split()


def make_docs_df(spark, texts, ids=None, langs=None, sources=None):
    nulls = [None] * len(texts)
    return make_df(
        spark,
        DOCS_SCHEMA,
        *zip(
            ids or range(len(texts)),
            texts,
            langs or nulls,
            sources or nulls,
            strict=True,
        ),
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )


def random_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"e{rng.randrange(10**9)}"
    return " ".join(tokens)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def smallest_reachable(ids, edges):
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
