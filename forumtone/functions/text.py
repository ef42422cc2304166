"""Comment text preparation as native Spark column expressions.

The stages run in this order: flatten newlines and tabs, remove links,
lower-case, split on spaces, detach edge punctuation, drop stray one-character
symbols. The last three fuse into one regular-expression extraction, so the
whole tokenizer stays inside the JVM and whole-stage code generation; no
Python worker sees the text.

N-grams are built from the token array with array lambdas. Callers should
materialize the token column in its own projection (``with_tokens``) before
building terms from it, so the regular expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumtone.config import CLAUSE_MARKS

# Each run of newlines and tabs becomes one space.
WHITESPACE_RUN = r"[\n\t]+"

# A Markdown link '[label](target)' keeps its label; a bare URL with a
# lower-case http or https scheme is dropped up to the next white-space
# character. The class spells out Unicode white space, no-break space included.
LINK = r"\[([^)]*)\]\([^)]*\)|https?://[^\t-\r\x1c-\x20\x85\p{Z}]+"

# A token is the stretch of a space-separated piece from its first to its last
# letter or digit, or a single clause mark.
TOKEN = r"[\p{L}\p{N}](?:[^ ]*[\p{L}\p{N}])?|[.,!?;:]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_whitespace(text: Column | str) -> Column:
    """Replace each run of newlines and tabs by one space."""
    return F.regexp_replace(_col(text), WHITESPACE_RUN, " ")


def remove_links(text: Column | str) -> Column:
    """Turn Markdown links into their labels and delete bare http(s) URLs."""
    return F.regexp_replace(_col(text), LINK, "$1")


def normalized_text(text: Column | str) -> Column:
    """Whitespace flattened, links removed, then lower-cased."""
    return F.lower(remove_links(flatten_whitespace(text)))


def tokens(text: Column | str) -> Column:
    """Ordered tokens of a text: words with inner symbols kept, and clause marks.

    NULL text gives NULL; text without tokens gives an empty array.
    """
    return F.regexp_extract_all(normalized_text(text), F.lit(TOKEN), 0)


def cleaned_text(token_array: Column | str) -> Column:
    """Tokens joined by single spaces, clause marks included."""
    return F.array_join(_col(token_array), " ")


def _words(token_array: Column) -> Column:
    """Tokens with clause marks replaced by NULL, so n-grams through them vanish."""
    return F.transform(token_array, lambda x: F.when(~x.isin(*CLAUSE_MARKS), x))


def unigrams(token_array: Column | str) -> Column:
    """All tokens that are not clause marks, in text order."""
    return F.filter(_col(token_array), lambda x: ~x.isin(*CLAUSE_MARKS))


def _longer(grams: Column, words: Column, n: int) -> Column:
    """Each gram of n - 1 words joined to the word after it.

    A gram that touches a NULL (a clause mark) or lacks a next word becomes NULL.
    """
    return F.zip_with(grams, F.slice(words, n, F.size(words)), lambda a, b: F.concat(a, F.lit("_"), b))


def _present(grams: Column) -> Column:
    return F.filter(grams, lambda g: g.isNotNull())


def _ngrams(words: Column, n: int) -> Column:
    """Adjacent n-grams of a word array whose clause marks are NULL."""
    grams = words
    for k in range(2, n + 1):
        grams = _longer(grams, words, k)
    return _present(grams)


def bigrams(token_array: Column | str) -> Column:
    """Adjacent token pairs joined by '_' that touch no clause mark."""
    return _ngrams(_words(_col(token_array)), 2)


def trigrams(token_array: Column | str) -> Column:
    """Adjacent token triples joined by '_' that touch no clause mark."""
    return _ngrams(_words(_col(token_array)), 3)


def term_bag_from_words(words: Column | str, pairs: Column | str, keep_empty: bool = False) -> Column:
    """Unigrams, then bigrams, then trigrams, repeats kept.

    ``words`` is a token array whose clause marks are already NULL (see
    ``mark_free_words``), ``pairs`` its ``word_pairs``. With ``keep_empty``
    each empty n-gram group adds one empty-string term instead of nothing.
    """
    w, p = _col(words), _col(pairs)
    groups = [w, p, _longer(p, w, 3)]
    if not keep_empty:
        return _present(F.concat(*groups))
    groups = [_present(g) for g in groups]
    return F.concat(*[F.when(F.size(g) == 0, F.array(F.lit(""))).otherwise(g) for g in groups])


def word_pairs(words: Column | str) -> Column:
    """Each word joined to the next, NULL where there is none: bigrams still in their places."""
    return _longer(_col(words), _col(words), 2)


def mark_free_words(token_array: Column | str) -> Column:
    """Token array with each clause mark replaced by NULL."""
    return _words(_col(token_array))


def with_tokens(df, text_col: str = "body", out: str = "tokens"):
    """Add the token array of ``text_col`` as column ``out``."""
    return df.withColumn(out, tokens(text_col))


def with_terms(df, text_col: str = "body", out: str = "terms", keep_empty: bool = False,
               keep_tokens: bool = False):
    """Add the term bag of ``text_col`` as column ``out``.

    Four projections: tokens, mark-free words, word pairs, terms. The optimizer
    keeps them apart because each intermediate array is referenced several
    times, so the regular expression and the lambdas each run once per row.
    """
    tmp_t, tmp_w, tmp_p = f"__{out}_tokens", f"__{out}_words", f"__{out}_pairs"
    df = df.withColumn(tmp_t, tokens(text_col))
    df = df.withColumn(tmp_w, mark_free_words(tmp_t))
    df = df.withColumn(tmp_p, word_pairs(tmp_w))
    df = df.withColumn(out, term_bag_from_words(tmp_w, tmp_p, keep_empty))
    if keep_tokens:
        return df.drop(tmp_w, tmp_p).withColumnRenamed(tmp_t, "tokens")
    return df.drop(tmp_t, tmp_w, tmp_p)


def with_ngram_columns(df, text_col: str = "body"):
    """Add ``cleaned``, ``unigrams``, ``bigrams`` and ``trigrams`` of ``text_col``."""
    df = df.withColumn("__tokens", tokens(text_col))
    df = df.withColumn("__words", mark_free_words("__tokens"))
    w = F.col("__words")
    return (
        df.withColumn("cleaned", cleaned_text("__tokens"))
        .withColumn("unigrams", F.filter(w, lambda x: x.isNotNull()))
        .withColumn("bigrams", _ngrams(w, 2))
        .withColumn("trigrams", _ngrams(w, 3))
        .drop("__tokens", "__words")
    )
