"""Text expressions: whitespace tokens, ASCII words and the default stop words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return and
# form feed.  Vertical tab, no-break space and other Unicode spaces are part
# of a token, as in the classic Java string tokenizer.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"

# The default English stop words, lower-case and written without apostrophes
# (so "well", "ill" and "id" are stop words too).  The list is kept as it was
# first written; "its" and "were" appear twice, leaving 172 distinct words.
DEFAULT_STOP_WORDS = (
    "a", "about", "above", "after", "again", "against", "all",
    "am", "an", "and", "any", "are", "arent", "as", "at", "be", "because", "been", "before", "being",
    "below", "between", "both", "but", "by", "cant", "cannot", "could", "couldnt", "did", "didnt", "do",
    "does", "doesnt", "doing", "dont", "down", "during", "each", "few", "for", "from", "further", "had",
    "hadnt", "has", "hasnt", "have", "havent", "having", "he", "hed", "hell", "hes", "her", "here",
    "heres", "hers", "herself", "him", "himself", "his", "how", "hows", "i", "id", "ill", "im", "ive",
    "if", "in", "into", "is", "isnt", "it", "its", "its", "itself", "lets", "me", "more", "most", "mustnt",
    "my", "myself", "no", "nor", "not", "of", "off", "on", "once", "only", "or", "other", "ought", "our",
    "ours", "ourselves", "out", "over", "own", "same", "shant", "she", "shed", "shell", "shes", "should",
    "shouldnt", "so", "some", "such", "than", "that", "thats", "the", "their", "theirs", "them",
    "themselves", "then", "there", "theres", "these", "they", "theyd", "theyll", "theyre", "theyve",
    "this", "those", "through", "to", "too", "under", "until", "up", "very", "was", "wasnt", "we", "wed",
    "well", "were", "weve", "were", "werent", "what", "whats", "when", "whens", "where", "wheres", "which",
    "while", "who", "whos", "whom", "why", "whys", "with", "wont", "would", "wouldnt", "you", "youd",
    "youll", "youre", "youve", "your", "yours", "yourself", "yourselves",
)


def split_tokens(text: Column | str) -> Column:
    """Array of the non-empty whitespace-separated tokens of ``text``.

    A null text gives a null array, which ``explode`` turns into no rows.
    """
    parts = F.split(F.col(text) if isinstance(text, str) else text, TOKEN_SEPARATORS)
    return F.filter(parts, lambda t: t != F.lit(""))


def ascii_word(token: Column | str) -> Column:
    """Delete every character but ASCII letters, then lower-case.

    Deleting first means a non-ASCII letter vanishes instead of being mapped
    to an ASCII one (the Kelvin sign never becomes ``k``).  The result may be
    empty; callers drop empty words.
    """
    token = F.col(token) if isinstance(token, str) else token
    return F.lower(F.regexp_replace(token, "[^A-Za-z]", ""))


def ascii_words(text: Column | str) -> Column:
    """Array of the lower-case ASCII words of a line; it may hold empty strings.

    Equal to splitting into tokens and applying ``ascii_word`` to each, but
    cheaper: deleting every character that is neither an ASCII letter nor a
    separator leaves each token's letters in place, so one regex pass over
    the line replaces one per token.  Callers drop the empty words.
    """
    text = F.col(text) if isinstance(text, str) else text
    letters = F.lower(F.regexp_replace(text, "[^A-Za-z \\t\\n\\r\\f]", ""))
    return F.split(letters, TOKEN_SEPARATORS)
