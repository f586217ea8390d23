"""Rating expressions and the numeric user id used by the factor model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nestrec import schemas as S


def user_number(user_id: Column) -> Column:
    """Remove every upper-case 'U' and 'C' and read the rest as a 64-bit decimal integer.

    'U7' and 'C7' both give 7; anything whose rest is not a plain decimal integer gives null.
    """
    rest = F.translate(user_id, "UC", "")
    return F.when(rest.rlike(r"^-?[0-9]+$"), rest.try_cast("bigint"))


def is_trainable(user_id: Column) -> Column:
    """Only users whose id starts with an upper-case 'U' are trained on."""
    return user_id.startswith("U")


def explicit_rating(reaction: Column, views: Column, contacts: Column, shares: Column) -> Column:
    """0-to-5 priority ladder; the first matching rule wins."""
    r = F.upper(reaction)
    return (
        F.when(r == F.lit(S.REACTION_POSITIVE), F.lit(5.0))
        .when(r == F.lit(S.REACTION_NEGATIVE), F.lit(1.0))
        .when(contacts > 0, F.lit(4.0))
        .when(shares > 0, F.lit(3.0))
        .when(views > 0, F.lit(2.0))
        .when(r == F.lit(S.REACTION_NEUTRAL), F.lit(1.0))
        .otherwise(F.lit(0.0))
        .cast("float")
    )


def implicit_rating(reaction: Column, views: Column, contacts: Column, shares: Column) -> Column:
    """Weighted activity score: positive 100, negative 0, else views + 2 shares + 5 contacts."""
    r = F.upper(reaction)
    weight = views + F.lit(2) * shares + F.lit(5) * contacts
    return (
        F.when(r == F.lit(S.REACTION_POSITIVE), F.lit(100.0))
        .when(r == F.lit(S.REACTION_NEGATIVE), F.lit(0.0))
        .when((weight == 0) & (r == F.lit(S.REACTION_NEUTRAL)), F.lit(1.0))
        .otherwise(weight.cast("double"))
        .cast("float")
    )
