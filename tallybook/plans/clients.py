"""Client reports: revenue rankings, trends and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import clients, matching
from tallybook.sources.books import Books


def client_size_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank clients by revenue, with their individual and cumulative revenue shares."""
    return clients.client_size_ranking(Books(spark, input_dir).invoices)


def client_monthly_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each client's monthly revenue with its rolling three-month sum and mean."""
    return clients.client_monthly_revenue(Books(spark, input_dir).invoices)


def top_clients_per_quarter(
    spark: SparkSession, input_dir: str, top: int = 10
) -> DataFrame:
    """Return the top clients by revenue for each quarter."""
    books = Books(spark, input_dir)
    return clients.top_clients_per_quarter(books.invoices, books.clients, top)


def cohort_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report client retention and revenue by start-year cohort."""
    books = Books(spark, input_dir)
    return clients.cohort_revenue(books.invoices, books.history)


def unknown_client_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List invoiced client keys missing from the register and suggest a likely match for each."""
    books = Books(spark, input_dir)
    return matching.suggest_client_keys(books.invoices, books.clients)


def client_entity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group client keys into entities by shared company or VAT ID and report each entity's total revenue."""
    books = Books(spark, input_dir)
    return matching.client_entity_groups(books.clients, books.invoices)


def similar_client_names(
    spark: SparkSession, input_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Find likely duplicate clients registered under different keys by fuzzy matching their names."""
    return matching.find_similar_client_names(
        Books(spark, input_dir).clients, min_similarity
    )
