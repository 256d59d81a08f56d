"""Column expressions for store keys.

A model's key template is a store prefix followed by a placeholder naming the
entity class (``cobuy_cf_songid``); a product's template ends in one
``_``-separated placeholder segment (``rs_simsong_songid``).  These helpers
turn templates into prefixes and prefixes plus seed ids into keys, all as
built-in expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The entity classes a product may be built for; the placeholder of a class is
# the class name followed by "id" (songid, albumid, singerid).
ENTITY_CLASSES = ("song", "album", "singer")


def key_rest(key: Column, prefix: Column) -> Column:
    """The part of ``key`` after ``prefix`` (caller checks the key starts with it)."""
    return F.substring(key, F.length(prefix) + 1, F.lit(2147483647))


def member_text(member: Column) -> Column:
    """A sorted-set member (UTF-8 bytes) as text."""
    return member.cast("string")
