"""Every job returns exactly the documented columns and types."""

import pytest

from reelcart.cli import available_jobs

OUTPUT_SCHEMAS = {
    "actor_separation": "actor_name string, steps int",
    "address_regex": "purchase_address string, city string, state string",
    "address_split": "purchase_address string, city string, state string",
    "audit_not_null": "table_name string, column_name string, nulls bigint",
    "audit_orphan_references": "child_table string, fk string, orphans bigint",
    "audit_unique_emails": "email_key string, num_users bigint",
    "audit_unique_view_keys": "user_nickname string, movie_title string, movie_director string, view_date date, num_rows bigint",
    "avg_imdb_by_genre": "genre_name string, avg_imdb decimal(5,2)",
    "avg_imdb_by_genre_unrounded": "genre_name string, avg_imdb decimal(7,5)",
    "avg_rating_per_movie": "movie_title string, movie_director string, avg_rating decimal(4,2)",
    "baskets_in_state": "order_id bigint, products array<string>",
    "best_film_cast": "year int, title string, rating double, actors array<string>",
    "best_film_full_cast": "year int, title string, rating double, actors array<string>",
    "best_film_per_year": "year int, title string, rating double, actor string",
    "calendar_revenue": "month int, month_name string, total double",
    "cast_of_all_genres": "movie_title string, movie_director string, actor_name string",
    "cast_of_all_genres_exact": "movie_title string, movie_director string, actor_name string",
    "catalog_snapshot_load": "table_name string, num_rows bigint",
    "cleaning_audit": "rows_before bigint, rows_after bigint",
    "distinct_states": "state string",
    "distinct_viewers_approx": "movie_title string, movie_director string, viewers bigint",
    "expiring_contracts": "user_nickname string, end_date date",
    "film_reports": "report string, year int, title string, rating double, actor string, costar string,"
                    " actors array<string>, count bigint",
    "film_credit_report": "title string, year int, actor string, rating double",
    "genres_of_most_viewed": "movie_title string, movie_director string, genre_name string, num_views bigint",
    "keyword_counts": "keyword_word string, freq bigint",
    "monthly_revenue": "month int, total double",
    "monthly_revenue_stream": "year int, month int, total double",
    "months_by_revenue": "month_name string, total double",
    "most_commented_director": "movie_director string, avg_comments double",
    "most_commented_director_all": "movie_director string, avg_comments double",
    "movie_recommendations": "user_nickname string, rank int, movie_title string, movie_director string, score double",
    "movies_per_director": "director string, num_movies bigint",
    "multi_genre_directors": "director string, num_genres bigint",
    "multi_genre_movies": "movie_title string, movie_director string, genres array<string>",
    "multi_item_orders_by_hour": "hour int, num_orders bigint",
    "multilingual_viewers": "user_nickname string, num_languages bigint",
    "name_reverse_udf": "nickname string, first_name string, reversed_name string",
    "partition_summary": "year int, num_months bigint",
    "amount_quantile_sketches": "period string, count bigint, min double, p25 double, p50 double, p75 double, max double",
    "product_itemsets": "products array<string>, num_orders bigint",
    "people_enrichment": "id bigint, nickname string, name string, age int, birth_year int, years_to_retirement int",
    "retail_partitioned_load": "order_id bigint, product string, quantity_ordered int, price_each double, order_date timestamp, purchase_address string, city string, state string, year int, month int",
    "retail_rejected_lines": "source_file string, order_id string, product string, quantity_ordered string, price_each string, order_date string, purchase_address string, reason string",
    "retail_statistics_rejects": "source_file string, order_id string, product string, quantity_ordered string, price_each string, order_date string, purchase_address string, reason string",
    "retail_statistics_report": "order_id string, product string, quantity_ordered double, price_each double, order_date timestamp, purchase_address string, amount double, month_name string",
    "retail_stream_ingest": "order_id bigint, product string, quantity_ordered int, price_each double, order_date timestamp, purchase_address string, city string, state string, year int, month int",
    "retail_typed_clean": "order_id string, product string, quantity_ordered int, price_each double, order_date timestamp, purchase_address string, city string, state string, month int, year int",
    "sales_histogram": "bin int, lo double, hi double, count bigint",
    "sales_summary": "count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double",
    "sales_summary_approx": "count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double",
    "sales_year_roundtrip": "order_id bigint, product string, quantity_ordered int, price_each double, order_date timestamp, purchase_address string, city string, state string, month int",
    "partition_summary_from_dataset": "year int, num_months bigint",
    "products_bought_together": "product string, other_product string, num_orders bigint, confidence double, lift double",
    "retail_yearly_reports": "report string, label string, value double, products array<string>",
    "statistics_reports": "report string, label string, value double, lo double, hi double",
    "subscriber_churn": "month date, subscribers bigint, joined bigint, lost bigint",
    "views_dedup_merge_incremental": "user_nickname string, movie_title string, movie_director string,"
                                     " view_date date, export_no int",
    "sample_order_dates": "order_date string",
    "staff_sales_cleaning": "name string, units int, euros int, city string, staff_id string",
    "top_actor_per_movie": "movie_title string, movie_director string, actor_name string, num_views bigint",
    "top_cities": "city string, units bigint",
    "top_costar_pairs": "actor1 string, actor2 string, count bigint",
    "top_costar_pairs_normalized": "actor1 string, actor2 string, count bigint",
    "top_keywords": "keyword_word string, freq bigint",
    "top_products": "product string, units double",
    "top_rated_genre_rows": "title string, director string, imdb_rating decimal(3,1), genre_name string",
    "top_rated_with_genres": "title string, director string, imdb_rating decimal(3,1), genres array<string>",
    "top_viewers": "user_nickname string, num_views bigint",
    "users_without_contract": "nickname string, registration_date date",
    "viewer_retention": "cohort date, months_since int, viewers bigint, retention double",
    "catalog_rejected_rows": "table_name string, user_nickname string, movie_title string, movie_director string,"
                             " detail string, reason string",
    "comment_keywords": "movie_title string, movie_director string, word string, num_comments bigint, score double",
    "viewing_sessions": "user_id bigint, session_start timestamp, session_end timestamp, num_events bigint",
    "views_with_ratings_stream": "user_nickname string, movie_title string, movie_director string, view_date date,"
                                 " imdb_id string, rating_date date, rating decimal(2,1), days_to_rating int",
    "views_without_valid_contract": "user_nickname string, movie_title string, movie_director string, view_date date,"
                                    " last_end date, days_lapsed int",
    "views_dedup_merge": "user_nickname string, movie_title string, movie_director string, view_date date",
    "views_per_user": "user_nickname string, num_views bigint",
    "views_per_user_stream": "user_nickname string, num_views bigint",
    "watch_history": "user_nickname string, title string, director string",
}


def test_every_job_has_a_documented_schema():
    assert set(OUTPUT_SCHEMAS) == set(available_jobs())


@pytest.mark.parametrize("name", sorted(OUTPUT_SCHEMAS))
def test_output_schema(spark, sf_small, name):
    df = available_jobs()[name](spark, sf_small)
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == OUTPUT_SCHEMAS[name]
