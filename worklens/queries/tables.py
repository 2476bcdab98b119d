"""Input tables and intermediate results shared across queries."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from worklens.operators.chunks import count_scores_at_least
from worklens.operators.classification import (
    flag_by_threshold,
    flag_by_vocabulary,
    summarise,
)
from worklens.operators.extraction import PhraseExtractor, collect_stop_words
from worklens.operators.features import chunk_counts
from worklens.operators.sectors import (
    allocate,
    compute_occupation_weights,
    summarise_sections,
    with_section,
)
from worklens.operators.vocabulary import learn_terms, filter_by_gold_similarity
from worklens.operators.word_model import WordModel
from worklens.settings import BENCHMARK_YEAR, ThresholdRules, VocabularyRules
from worklens.sources.accounts import get_benchmark_accounts
from worklens.sources.adverts import filter_by_years, read_adverts
from worklens.sources.census import unpivot_census
from worklens.sources.layout import repartition_for_extraction
from worklens.sources.scratch import materialise
from worklens.sources.tables import read_table, table_path


class Tables:
    """A folder with ``adverts.parquet`` and the other tables that the README lists."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.folder, name))

    @cached_property
    def all_adverts(self) -> DataFrame:
        """All source advert rows, with no date filter."""
        return read_adverts(self.spark, table_path(self.folder, "adverts"))

    @cached_property
    def adverts(self) -> DataFrame:
        """Adverts filtered to the available years."""
        return filter_by_years(self.all_adverts)

    @cached_property
    def packed(self) -> DataFrame:
        """The archive of parsed adverts with one row per advert."""
        return self["archive_packed"]

    @cached_property
    def chunks(self) -> DataFrame:
        """The archive of parsed adverts with one row per chunk."""
        return self["archive_chunks"]

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        """The stop words used as phrase delimiters."""
        return collect_stop_words(self["stop_words"])

    @cached_property
    def word_model(self) -> WordModel:
        """The word model used to score phrases."""
        return WordModel(self["word_vectors"])

    @cached_property
    def polish_model(self) -> WordModel:
        """The word model used to filter a learned vocabulary by similarity."""
        return WordModel(self["polish_vectors"])

    def texts(self, subpartition_columns: Sequence[str] = ()) -> DataFrame:
        """Repartition ``adverts`` for extraction and for writing by year and ``subpartition_columns``."""
        return repartition_for_extraction(self.adverts, subpartition_columns)

    def extractor(self, compact: bool = False) -> PhraseExtractor:
        """Create a phrase extractor from the folder's stop words and word vectors."""
        return PhraseExtractor(self.stop_words, self.word_model, compact=compact)

    def weights(self, strict: bool = False) -> DataFrame:
        """Compute the census weights that allocate each occupation to industry groups."""
        return compute_occupation_weights(unpivot_census(self["census"]), strict)

    def accounts(self, year: int = BENCHMARK_YEAR, unit: str = "millions") -> DataFrame:
        """Return the national accounts for ``year``."""
        return get_benchmark_accounts(self["supply_use"], year, unit)

    def vocabulary(self, rules: VocabularyRules) -> DataFrame:
        """Learn a vocabulary from the packed archive and materialise it."""
        return materialise(learn_terms(self.packed, rules))

    def polished_vocabulary(self, rules: VocabularyRules) -> DataFrame:
        """Learn a vocabulary from the packed archive, filter it by similarity and materialise it."""
        return materialise(
            filter_by_gold_similarity(
                learn_terms(self.packed, rules), self.polish_model
            )
        )

    def vocabulary_flags(self, rules: VocabularyRules) -> DataFrame:
        """Classify adverts in the packed archive using the filtered vocabulary."""
        return flag_by_vocabulary(self.packed, self.polished_vocabulary(rules), rules)

    def vocabulary_sectors(self, rules: VocabularyRules) -> DataFrame:
        """Aggregate ``vocabulary_flags`` by year and allocate the counts to industry groups."""
        return allocate(summarise(self.vocabulary_flags(rules)), self.weights())

    def threshold_flags(self, rules: ThresholdRules) -> DataFrame:
        """Classify adverts in the chunk archive by their data-related chunk count."""
        return flag_by_threshold(chunk_counts(self.chunks, rules.min_sim), rules)

    def threshold_sectors(self, rules: ThresholdRules) -> DataFrame:
        """Aggregate ``threshold_flags`` by year and allocate the counts using the strict weights."""
        return allocate(
            summarise(self.threshold_flags(rules)), self.weights(strict=True)
        )

    def rule_sections(self, rules: ThresholdRules) -> DataFrame:
        """Classify each row of the packed archive and aggregate by industry section."""
        data_chunk_count = count_scores_at_least("sim_scores", rules.min_sim)
        features = self.packed.withColumn("n_chunks_data", data_chunk_count)
        return summarise_sections(with_section(flag_by_threshold(features, rules)))
