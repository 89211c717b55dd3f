"""Jobs that profile the catalogue, ratings and modelling cohort, producing the source tables for charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.functions.lists import replace_unknown_category, split_list
from reelwise.functions.scalars import (
    to_string_or_default,
    format_amount,
    format_amount_text,
)
from reelwise.functions.text import (
    LIST_WORD_PATTERN,
    WORD_PATTERN,
    normalise,
    remove_stop_words,
    word_count,
)
from reelwise.operators import frequencies, summaries
from reelwise.operators.frequencies import count_rows, with_share
from reelwise.operators.ranking import head_and_tail, with_running_totals, top_k
from reelwise.operators.relational import (
    join_group_values,
    columns_containing,
    join_column_blocks,
    nans_to_nulls,
    stack,
    union_all,
)
from reelwise.operators.summaries import (
    QUARTILES,
    box_summary,
    describe,
    cumulative_distribution,
    histogram,
)
from reelwise.plans import catalogue
from reelwise.plans.catalogue import (
    CLASSES,
    NUMERIC_COLUMNS,
    read_catalogue,
    read_cohort,
    filter_train_rows,
)
from reelwise.plans.features import GENRE_ENCODER, LANGUAGE_ENCODER
from reelwise.runtime import (
    run_concurrently,
    resolve_output_folder,
    create_literal_df,
    materialize,
    repartition_if_small,
)
from reelwise.sources.csv_files import write_reports
from reelwise.sources.schemas import SNAPSHOT_COLUMNS
from reelwise.sources.tables import read_table
from reelwise.sources.word_lists import read_stop_words

COLUMN_KINDS = {
    "id": ["id"],
    "category": catalogue.CATEGORY_COLUMNS,
    "text": catalogue.TEXT_COLUMNS,
    "image": catalogue.IMAGE_COLUMNS,
    "number": NUMERIC_COLUMNS,
}
WORD_PATTERNS = {
    "overview": WORD_PATTERN,
    "tagline": WORD_PATTERN,
    "keywords": LIST_WORD_PATTERN,
}
MISSING_PLACEHOLDER = "nan"


def profile_catalogue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values in every catalogue column and summarise the categorical and numeric columns.

    Writes reports for the profile with data types, the genre, language and status frequencies,
    and the histograms and box plot statistics of the numeric columns.
    """
    movies = read_catalogue(spark, input_dir).select(*SNAPSHOT_COLUMNS)
    distribution, category_counts, missing_stats = run_concurrently(
        spark,
        lambda: cumulative_distribution(movies, NUMERIC_COLUMNS),
        lambda: materialize(
            frequencies.category_counts(movies, catalogue.CATEGORY_COLUMNS)
        ),
        lambda: materialize(frequencies.profile_missing_values(movies)),
    )
    kinds = [(name, kind) for kind, names in COLUMN_KINDS.items() for name in names]
    profile_dfs = [
        create_literal_df(spark, kinds, "column_name string, kind string"),
        missing_stats,
        frequencies.describe_categories(category_counts),
        describe(distribution).withColumnRenamed("variable", "column_name").drop("n"),
    ]
    n_distinct = F.when(F.col("kind") == "category", F.zeroifnull("n_distinct"))
    profile = materialize(
        join_column_blocks(*profile_dfs, key="column_name")
        .withColumn("n_distinct", n_distinct)
        .coalesce(1)
    )
    write_reports(
        resolve_output_folder(spark, output_dir),
        catalogue_profile=profile,
        genre_frequencies=genre_shares(spark, input_dir),
        language_frequencies=with_share(
            category_counts.filter(F.col("column_name") == "original_language")
        ),
        status_frequencies=with_share(
            category_counts.filter(F.col("column_name") == "status")
        ),
        numeric_histograms=histogram(distribution),
        numeric_boxes=box_summary(distribution),
    )
    return profile.drop("data_type")


def profile_catalogue_text(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute word count histograms and quartiles for overviews, taglines and keyword lists.

    Missing text counts as one placeholder word. Also writes a report of box plot statistics.
    """
    texts = repartition_if_small(
        read_catalogue(spark, input_dir).select(*WORD_PATTERNS)
    )
    word_counts = {
        name: word_count(
            to_string_or_default(F.col(name), MISSING_PLACEHOLDER), pattern
        )
        for name, pattern in WORD_PATTERNS.items()
    }
    distribution = cumulative_distribution(
        texts.withColumns(word_counts), list(word_counts)
    )
    histograms = histogram(distribution).join(
        describe(distribution).select("variable", *QUARTILES), "variable"
    )
    histograms = materialize(histograms.withColumnRenamed("variable", "column_name"))
    folder = resolve_output_folder(spark, output_dir)
    write_reports(
        folder,
        word_count_histograms=histograms,
        word_count_boxes=box_summary(distribution),
    )
    return histograms


def profile_training_cohort(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the cohort's class balance and the training set's genre and language frequencies.

    Rare categories are grouped. Also writes histograms of budget, vote average and cleaned overview length.
    """
    cohort = read_cohort(spark, input_dir)
    train = filter_train_rows(cohort)
    n_words = word_count(
        remove_stop_words(
            normalise(F.col("overview")), read_stop_words(spark, input_dir)
        )
    )
    measures = repartition_if_small(
        cohort.select("budget", "vote_average", "overview")
    ).withColumn("overview_n_words", n_words)
    genre_labels, language_labels, measure_counts = run_concurrently(
        spark,
        lambda: GENRE_ENCODER.fit(train).settings.labels,
        lambda: LANGUAGE_ENCODER.fit(train).settings.labels,
        lambda: materialize(
            summaries.value_counts(
                measures, ["budget", "vote_average", "overview_n_words"]
            )
        ),
    )
    exploded_genres = train.select(
        F.explode(split_list(F.col("genres"))).alias("genre")
    )
    facet_dfs = [
        df.select(F.lit(facet).alias("facet"), category.alias("category"))
        for facet, df, category in [
            ("class", cohort, F.col("class_name")),
            (
                "genre",
                exploded_genres,
                replace_unknown_category(F.col("genre"), genre_labels),
            ),
            (
                "language",
                train,
                replace_unknown_category(F.col("original_language"), language_labels),
            ),
        ]
    ]
    facets = with_share(
        materialize(count_rows(union_all(facet_dfs), "facet", "category")), ["facet"]
    )
    write_reports(
        resolve_output_folder(spark, output_dir),
        cohort_facets=facets,
        cohort_histograms=histogram(measure_counts),
    )
    return facets


def profile_ratings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the distinct users and movies in the ratings and compute box plot statistics of the rating values.

    Writes the summary and a histogram as reports.
    """
    ratings = nans_to_nulls(read_table(spark, input_dir, "ratings"))
    totals = ratings.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_if(F.isnull("rating")).alias("n_missing"),
    )
    counts, distribution = run_concurrently(
        spark,
        lambda: materialize(totals),
        lambda: cumulative_distribution(ratings, ["rating"]),
    )
    box_stats = box_summary(distribution).select(
        "min", *QUARTILES, "max", "whisker_lo", "whisker_hi", "n_outliers"
    )
    summary = materialize(
        join_group_values(counts, box_stats, []).fillna({"n_outliers": 0})
    )
    write_reports(
        resolve_output_folder(spark, output_dir),
        rating_summary=summary,
        rating_histogram=histogram(distribution),
    )
    return summary


def cohort_missing_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows and missing values per column, before and after the segmentation and classification filters."""
    movies = read_catalogue(spark, input_dir)
    stage_filters = {
        "catalogue": F.lit(True),
        "segmentation": catalogue.is_segmentation_eligible(movies),
        "classification": catalogue.is_classification_eligible(movies),
    }
    counts = frequencies.count_missing(movies, list(SNAPSHOT_COLUMNS), stage_filters)
    return counts.select(
        F.col("subset").alias("stage"), "column_name", "n_rows", "n_missing"
    )


def genre_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each genre's count and its share of movies and of all list elements. A missing list counts as 'nan'."""
    movies = read_catalogue(spark, input_dir)
    genres = movies.select(
        F.explode(
            split_list(to_string_or_default(F.col("genres"), MISSING_PLACEHOLDER))
        ).alias("genre")
    )
    counts = count_rows(genres, "genre").withColumn(
        "share_of_rows", F.col("n") / count_rows(movies).scalar()
    )
    return with_share(counts, name="share_of_elements")


def category_shares(
    spark: SparkSession, input_dir: str, label_above: float = 0.01
) -> DataFrame:
    """Rank languages and statuses by frequency, flagging row shares greater than `label_above` for chart labels."""
    movies = read_catalogue(spark, input_dir)
    counts = frequencies.category_counts(
        movies, ["original_language", "status"]
    ).withColumn("categories", F.lit(1))
    ranked = with_running_totals(
        counts, ["column_name"], [F.desc("n"), "category"], ["n", "categories"]
    )
    return ranked.select(
        "column_name",
        "category",
        "n",
        (F.col("categories_before") + 1).cast("int").alias("rank"),
        (F.col("n") / F.col("n_total")).alias("share_of_present"),
        (F.col("n") / count_rows(movies).scalar()).alias("share_of_rows"),
    ).withColumn("labelled", F.col("share_of_rows") > label_above)


def most_and_least_rated_movies(
    spark: SparkSession, input_dir: str, top: int = 10
) -> DataFrame:
    """Return the movies with the most and the fewest ratings, breaking ties by ascending movie ID."""
    counts = count_rows(read_table(spark, input_dir, "ratings"), "movie_id")
    counts_by_direction = counts.select(
        "*", stack({"most": -F.col("n"), "least": F.col("n")}, "direction", "sort_key")
    )
    return top_k(
        counts_by_direction, ["sort_key", "movie_id"], top, ["direction"]
    ).select("direction", "rank", "movie_id", "n")


def numeric_histograms(
    spark: SparkSession, input_dir: str, bins: int = 10
) -> DataFrame:
    """Compute equal-width histograms of all numeric catalogue columns."""
    return histogram(
        summaries.unpivot_numeric(read_catalogue(spark, input_dir), NUMERIC_COLUMNS),
        bins=bins,
    )


def numeric_box_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers, notches and outlier counts of all numeric catalogue columns."""
    return box_summary(
        cumulative_distribution(read_catalogue(spark, input_dir), NUMERIC_COLUMNS)
    ).drop("min", "max")


def approx_numeric_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles of all numeric catalogue columns in one scan, with a relative rank error of 0.0001."""
    return summaries.approximate_percentiles(
        read_catalogue(spark, input_dir), NUMERIC_COLUMNS, [25, 50, 75]
    )


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct users and movies in the ratings, with a relative error of about 0.5%."""
    return frequencies.estimate_distinct(
        read_table(spark, input_dir, "ratings"), ["user_id", "movie_id"]
    )


def binned_class_crosstab(
    spark: SparkSession, input_dir: str, bins: int = 30
) -> DataFrame:
    """Cross-tabulate the cohort's good and bad movies against binned year, budget and runtime."""
    cohort = read_cohort(spark, input_dir)
    return summaries.binned_crosstab(
        cohort, ["year", "budget", "runtime"], "class_name", CLASSES, bins
    )


def category_class_crosstab(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the cohort's good and bad movies per original language, with an overall total."""
    cohort = read_cohort(spark, input_dir).withColumnRenamed(
        "original_language", "category"
    )
    return frequencies.class_crosstab(cohort, "category", "class_name", CLASSES).fillna(
        {"category": "TOTAL"}
    )


def catalogue_head_tail(
    spark: SparkSession,
    input_dir: str,
    head: int = 2,
    tail: int = 20,
    name_part: str = "vote_",
) -> DataFrame:
    """Preview the catalogue's first and last records, selecting the IDs and columns whose names contain `name_part`."""
    movies = nans_to_nulls(read_catalogue(spark, input_dir))
    selected_df = movies.select(
        "row_id", "id", *columns_containing(movies.drop("row_id", "id"), name_part)
    )
    return head_and_tail(selected_df, "row_id", head, tail)


def format_catalogue_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format amounts and purely numeric titles with thousands separators for use as report labels."""
    return read_table(spark, input_dir, "movies").select(
        "row_id",
        *(
            format_amount(F.col(name)).alias(f"{name}_text")
            for name in ("budget", "revenue", "popularity")
        ),
        format_amount_text(F.col("title")).alias("title_text"),
    )
