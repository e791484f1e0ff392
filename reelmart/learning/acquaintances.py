"""Index of directors and performers who are credited on the same title, in any role.

Most titles have few directors, so joining them to performers yields a small multiple of the credit
rows. Titles with very many directors are excluded from that join. Their credits are looked up only
for the requested pairs, so no collaboration is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.network.graph import PERSON_ID, TITLE_ID
from reelmart.operators.skew import Skew
from reelmart.sources.folders import Scratch

PAIR_COLUMNS = ["director_id", "performer_id"]

_MAX_PAIRED_DIRECTORS = 64


class CollaborationIndex:
    """Collaborations derived from the materialised credits of `directors` and `performers`."""

    def __init__(
        self, directors: DataFrame, performers: DataFrame, skew: Skew, scratch: Scratch
    ):
        self._scratch = scratch
        self._directors = skew.renamed(director_id=PERSON_ID)
        directors, performers = (
            df.select(TITLE_ID, PERSON_ID) for df in (directors, performers)
        )
        director_counts = directors.groupBy(TITLE_ID).count()
        large_titles = scratch.stash(
            director_counts.where(F.col("count") > _MAX_PAIRED_DIRECTORS).select(
                TITLE_ID
            )
        )
        self._unpaired = None
        if not large_titles.isEmpty():
            large_title_credits = skew.join(
                directors.union(performers), large_titles, [TITLE_ID], "left_semi"
            )
            self._unpaired = scratch.stash(large_title_credits.distinct())
            directors = skew.join(directors, large_titles, [TITLE_ID], "left_anti")
        pairs = skew.join(
            performers,
            directors.withColumnRenamed(PERSON_ID, "director_id"),
            [TITLE_ID],
        )
        self._paired = scratch.stash(
            pairs.select("director_id", PERSON_ID).toDF(*PAIR_COLUMNS)
        )

    def covering(self, pairs: DataFrame) -> DataFrame:
        """Return collaborating pairs, including all those in `pairs`. May contain duplicates."""
        if self._unpaired is None:
            return self._paired
        return self._paired.unionByName(
            self._scratch.stash(self._on_large_titles(pairs))
        )

    def narrow_to(self, directors: DataFrame) -> None:
        """Prune the index to these `director_id` values. Later lookups must use only these ids."""
        filtered_pairs = self._directors.join(
            self._paired, directors, ["director_id"], "left_semi", PAIR_COLUMNS
        )
        self._paired = self._scratch.stash(filtered_pairs)

    def _on_large_titles(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that share a large title, joining on the person with fewer such titles."""
        title_counts = self._unpaired.groupBy(PERSON_ID).count()
        skew = Skew.measure(pairs, *PAIR_COLUMNS)
        pairs = pairs.select(PAIR_COLUMNS)
        for id_column, count_column in zip(
            PAIR_COLUMNS, ("director_titles", "performer_titles")
        ):
            pairs = skew.join(
                pairs, title_counts.toDF(id_column, count_column), [id_column]
            )
        probe_by_director = F.col("director_titles") <= F.col("performer_titles")
        director, performer = map(F.col, PAIR_COLUMNS)
        probes = self._scratch.stash(
            pairs.select(
                *PAIR_COLUMNS,
                F.when(probe_by_director, director)
                .otherwise(performer)
                .alias(PERSON_ID),
                F.when(probe_by_director, performer)
                .otherwise(director)
                .alias("partner"),
            ).distinct()
        )
        partner_credits = self._unpaired.withColumnRenamed(PERSON_ID, "partner")
        return (
            Skew.measure_pairs(probes, self._unpaired, PERSON_ID)
            .join(probes, self._unpaired, [PERSON_ID], spread_by=PAIR_COLUMNS)
            .join(partner_credits, ["partner", TITLE_ID], "left_semi")
            .select(PAIR_COLUMNS)
        )
