"""Reference SQL for DuckDB over the four raw exports registered as views.

Each constant states what one job returns, in a second engine, so the tests
can compare the Spark jobs against an independent implementation.  The SQL
restates the cleaning rules directly (normalizing, whitespace, title case,
numbers, dates), builds the loan facts as a common table expression and ends
with one query per report.  The run date is DuckDB's ``current_date``.
"""

from __future__ import annotations

from lendlens.config import HOME_POSTAL_CODES, TITLE_SMALL_WORDS

_TAB = "chr(9)"


def _norm(c: str) -> str:
    t = f"trim({c}, ' ' || {_TAB})"
    return f"CASE WHEN {t} IN ('', 'NA') THEN NULL ELSE {t} END"


def _collapse(c: str) -> str:
    return f"regexp_replace({c}, '\\s+', ' ', 'g')"


def _label(c: str) -> str:
    return f"lower({_collapse(c)})"


def _date(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}'), '') AS DATE)"


def _decimal(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


def _digits(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({c}, '[^0-9]', '', 'g'), '') AS BIGINT)"


def _brackets(c: str) -> str:
    return f"replace(replace({c}, '[', ''), ']', '')"


def _title(c: str) -> str:
    small = ", ".join(f"'{w}'" for w in TITLE_SMALL_WORDS)
    toks = f"regexp_extract_all({_label(c)}, '[^ \\-]+|[ \\-]')"
    first = f"list_position(list_transform({toks}, lambda t: t IN (' ', '-')), false)"
    body = (
        f"array_to_string(list_transform({toks}, lambda t, i: CASE WHEN t IN (' ', '-') THEN t "
        f"WHEN i = {first} OR NOT list_contains([{small}], t) THEN upper(substr(t, 1, 1)) || substr(t, 2) "
        f"ELSE t END), '')"
    )
    return f"CASE WHEN {c} IS NOT NULL THEN {body} END"


def _bucket(c: str) -> str:
    return (
        f"CASE WHEN {c} > 200 AND {c} <= 400 THEN '200-400' WHEN {c} > 400 AND {c} <= 600 THEN '401-600' "
        f"WHEN {c} > 600 AND {c} <= 800 THEN '601-800' WHEN {c} > 800 AND {c} <= 1000 THEN '801-1000' "
        f"WHEN {c} > 1000 THEN '>1000' END"
    )


_HOME = ", ".join(str(z) for z in HOME_POSTAL_CODES)

_NORMALIZED = f"""
ck AS (SELECT {_norm('id')} AS id, {_norm('patron_id')} AS patron_id, {_norm('library_id')} AS library_id,
              {_norm('date_checkout')} AS date_checkout, {_norm('date_returned')} AS date_returned FROM checkouts),
lib AS (SELECT {_norm('id')} AS id, {_norm('name')} AS name, {_norm('street_address')} AS street_address,
               {_norm('city')} AS city, {_norm('region')} AS region, {_norm('postal_code')} AS postal_code FROM libraries),
bk AS (SELECT {_norm('id')} AS id, {_norm('title')} AS title, {_norm('authors')} AS authors, {_norm('publisher')} AS publisher,
              {_norm('publishedDate')} AS publishedDate, {_norm('categories')} AS categories, {_norm('price')} AS price,
              {_norm('pages')} AS pages FROM books),
cu AS (SELECT {_norm('id')} AS id, {_norm('name')} AS name, {_norm('street_address')} AS street_address,
              {_norm('city')} AS city, {_norm('state')} AS state, {_norm('zipcode')} AS zipcode,
              {_norm('birth_date')} AS birth_date, {_norm('gender')} AS gender, {_norm('education')} AS education,
              {_norm('occupation')} AS occupation FROM customers)"""

_CLEANED = f"""
clean_libraries AS (SELECT id AS library_id, {_label('name')} AS library_name, street_address AS library_street_address,
              {_title('city')} AS library_city, upper({_collapse('region')}) AS library_region,
              {_digits('postal_code')} AS library_postal_code FROM lib),
clean_books AS (SELECT id AS book_id, {_label('title')} AS book_title, {_brackets('authors')} AS book_authors,
              publisher AS book_publisher, {_date('publishedDate')} AS published_date,
              {_brackets('categories')} AS book_categories, {_decimal('price')} AS book_price,
              {_decimal('pages')} AS book_pages, {_bucket(_decimal('pages'))} AS book_pages_range FROM bk),
cu2 AS (SELECT *, {_digits('zipcode')} AS zip_n FROM cu),
clean_customers AS (SELECT id AS customer_id, name AS customer_name, street_address AS customer_street_address,
              {_title('city')} AS customer_city, state AS customer_state,
              CASE WHEN zip_n >= 10 THEN zip_n // 10 END AS customer_postal_code,
              CASE WHEN regexp_full_match(substr(birth_date, 1, 4), '[0-9]{{4}}') THEN CAST(substr(birth_date, 1, 4) AS BIGINT) END
                  AS customer_birth_date,
              lower(gender) AS customer_gender, {_label('education')} AS customer_education,
              {_label('occupation')} AS customer_occupation,
              coalesce(CASE WHEN zip_n >= 10 THEN zip_n // 10 END IN ({_HOME}), false) AS portland_postal_code FROM cu2),
dates AS (SELECT id AS book_id, patron_id AS customer_id, library_id, {_date('date_checkout')} AS date_checkout,
              {_date('date_returned')} AS date_returned FROM ck),
checkout_dates AS (SELECT *, CAST(datediff('day', date_checkout, date_returned) AS INTEGER) AS date_diff,
              datediff('day', date_checkout, date_returned) > 28 AS late_return,
              coalesce(date_checkout IS NOT NULL AND date_returned IS NOT NULL
                AND datediff('day', date_checkout, date_returned) >= 0
                AND date_checkout <= current_date AND date_returned <= current_date
                AND year(date_checkout) = 2018, false) AS valid FROM dates)"""

_FACTS = """
loan_facts AS (SELECT customer_id, customer_name, customer_street_address, customer_city, customer_state,
              customer_postal_code, customer_birth_date, customer_gender, customer_education, customer_occupation,
              book_id, book_title, book_authors, book_publisher, published_date, book_categories, book_price, book_pages,
              library_id, date_checkout, date_returned, library_name, library_street_address, library_city,
              library_region, library_postal_code, date_diff, late_return, book_pages_range, portland_postal_code
       FROM checkout_dates d
       JOIN clean_libraries USING (library_id)
       JOIN clean_books USING (book_id)
       JOIN clean_customers USING (customer_id)
       WHERE d.valid)"""

PREFIX = "WITH " + _NORMALIZED + "," + _CLEANED + "," + _FACTS + "\n"

_RATE = "CAST(count(late_return) AS BIGINT) AS number_of_checkouts, avg(CAST(late_return AS INTEGER)) AS proportion_late"
_ONLY_RATE = "avg(CAST(late_return AS INTEGER)) AS proportion_late"
_KEEP = "IS NOT NULL AND {c} NOT IN ('NA', 'others')"


def _kept(c: str) -> str:
    return f"{c} " + _KEEP.format(c=c)


LOAN_FACTS_SQL = PREFIX + "SELECT * FROM loan_facts"
CLEAN_LIBRARIES_SQL = PREFIX + "SELECT * FROM clean_libraries"
CLEAN_BOOKS_SQL = PREFIX + "SELECT * FROM clean_books"
CLEAN_CUSTOMERS_SQL = PREFIX + "SELECT * FROM clean_customers"
CHECKOUT_DATES_SQL = PREFIX + "SELECT * FROM checkout_dates"

LATE_BY_PAGES_SQL = PREFIX + f"""SELECT book_pages_range, {_RATE} FROM loan_facts
WHERE book_pages_range IS NOT NULL GROUP BY book_pages_range ORDER BY proportion_late DESC, book_pages_range"""

TOP_LATE_TITLES_SQL = PREFIX + f"""SELECT book_title, {_RATE} FROM loan_facts WHERE book_title IS NOT NULL
GROUP BY book_title ORDER BY proportion_late DESC, book_title LIMIT 20"""

LATE_BY_OCCUPATION_PAGES_SQL = PREFIX + f"""SELECT customer_occupation, book_pages_range, {_RATE} FROM loan_facts
WHERE book_pages_range IS NOT NULL AND book_pages_range <> '>1000' AND {_kept('customer_occupation')}
GROUP BY ALL"""

LATE_BY_EDUCATION_PAGES_SQL = PREFIX + f"""SELECT customer_education, book_pages_range, {_RATE} FROM loan_facts
WHERE book_pages_range IS NOT NULL AND book_pages_range <> '>1000' AND {_kept('customer_education')}
GROUP BY ALL"""

HOME_AREA_SUMMARY_SQL = PREFIX + """SELECT CAST(count_if(NOT portland_postal_code) AS BIGINT) AS false_count,
CAST(count_if(portland_postal_code) AS BIGINT) AS true_count,
CAST(count_if(portland_postal_code IS NULL) AS BIGINT) AS null_count FROM loan_facts"""

LATE_BY_EDUCATION_AREA_PAGES_SQL = PREFIX + """SELECT customer_education, portland_postal_code, book_pages_range,
CAST(count(*) AS BIGINT) AS number_of_books,
CASE WHEN count(late_return) = count(*) THEN avg(CAST(late_return AS INTEGER)) END AS proportion_late
FROM loan_facts WHERE customer_education IS NOT NULL AND book_pages_range IS NOT NULL
GROUP BY ALL HAVING count(*) >= 10
ORDER BY proportion_late DESC, customer_education, portland_postal_code, book_pages_range"""

LATE_BY_CATEGORY_SQL = PREFIX + f"""SELECT book_categories, {_RATE} FROM loan_facts WHERE book_categories IS NOT NULL
GROUP BY book_categories HAVING avg(CAST(late_return AS INTEGER)) >= 0.1
ORDER BY proportion_late DESC, book_categories"""

CATEGORY_RANK_SQL = PREFIX + f"""SELECT book_categories, proportion_late,
CAST(row_number() OVER (ORDER BY proportion_late DESC, book_categories) AS INTEGER) AS position
FROM (SELECT book_categories, {_ONLY_RATE} FROM loan_facts WHERE book_categories IS NOT NULL
      GROUP BY book_categories HAVING avg(CAST(late_return AS INTEGER)) >= 0.1)"""

LATE_BY_AREA_PAGES_SQL = PREFIX + f"""SELECT portland_postal_code, book_pages_range, {_RATE} FROM loan_facts
WHERE book_pages_range IS NOT NULL AND book_pages_range <> '>1000' GROUP BY ALL"""

LATE_BY_EDUCATION_OCCUPATION_SQL = PREFIX + f"""SELECT customer_education, customer_occupation, {_ONLY_RATE}
FROM loan_facts WHERE {_kept('customer_education')} AND {_kept('customer_occupation')} GROUP BY ALL"""

LATE_BY_POSTAL_PAIR_SQL = PREFIX + f"""SELECT library_postal_code, customer_postal_code, {_ONLY_RATE}
FROM loan_facts WHERE library_postal_code IS NOT NULL GROUP BY ALL"""

LATE_BY_PUBLISHER_SQL = PREFIX + f"""SELECT book_publisher, {_RATE} FROM loan_facts WHERE book_publisher IS NOT NULL GROUP BY ALL"""
LATE_BY_AUTHOR_SQL = PREFIX + f"""SELECT book_authors, {_RATE} FROM loan_facts WHERE book_authors IS NOT NULL GROUP BY ALL"""
LATE_BY_GENDER_SQL = PREFIX + f"""SELECT customer_gender, {_RATE} FROM loan_facts GROUP BY ALL"""
LATE_BY_BIRTH_DECADE_SQL = PREFIX + f"""SELECT CAST(customer_birth_date // 10 * 10 AS BIGINT) AS birth_decade, {_RATE}
FROM loan_facts GROUP BY ALL"""
LATE_BY_LIBRARY_SQL = PREFIX + f"""SELECT library_id, min(library_name) AS library_name, {_RATE} FROM loan_facts GROUP BY library_id"""
LATE_BY_CHECKOUT_MONTH_SQL = PREFIX + f"""SELECT CAST(month(date_checkout) AS INTEGER) AS checkout_month, {_RATE}
FROM loan_facts GROUP BY ALL"""
LATE_BY_LIBRARY_MONTH_SQL = PREFIX + f"""SELECT library_id, CAST(month(date_checkout) AS INTEGER) AS checkout_month, {_RATE}
FROM loan_facts GROUP BY ALL"""

LATE_BY_WEEKDAY_SQL = PREFIX + f"""SELECT CAST(isodow(date_checkout) AS INTEGER) AS checkout_weekday, {_RATE}
FROM loan_facts GROUP BY ALL"""
LATE_BY_PRICE_BAND_SQL = PREFIX + f"""SELECT price_band_low, price_band_low + 10.0 AS price_band_high, {_RATE}
FROM (SELECT *, CAST(floor(book_price / 10.0) * 10.0 AS DOUBLE) AS price_band_low FROM loan_facts) GROUP BY price_band_low"""
LATE_BY_BORROWER_AGE_SQL = PREFIX + f"""SELECT CAST(year(date_checkout) - customer_birth_date AS BIGINT) AS age_at_checkout, {_RATE}
FROM loan_facts GROUP BY ALL"""
LATE_BY_PUBLICATION_DECADE_SQL = PREFIX + f"""SELECT CAST(year(published_date) // 10 * 10 AS BIGINT) AS publication_decade,
{_RATE} FROM loan_facts GROUP BY ALL"""
LATE_BY_TITLE_AND_BRANCH_SQL = PREFIX + f"""SELECT library_id, book_title, {_RATE} FROM loan_facts
WHERE book_title IS NOT NULL GROUP BY ALL"""
OVERDUE_DAYS_DISTRIBUTION_SQL = PREFIX + """, c AS (SELECT CAST(date_diff - 28 AS INTEGER) AS days_overdue, CAST(count(*) AS BIGINT) AS loans
FROM loan_facts WHERE late_return GROUP BY ALL)
SELECT days_overdue, loans, sum(loans) OVER (ORDER BY days_overdue) / sum(loans) OVER () AS cumulative_share FROM c"""
REPEAT_LATE_BORROWERS_SQL = PREFIX + """SELECT customer_id, min(customer_name) AS customer_name, CAST(count(*) AS BIGINT) AS loans,
CAST(count_if(late_return) AS BIGINT) AS late_loans, count_if(late_return) / count(*) AS proportion_late,
list_sort(list_distinct(list(library_id))) AS library_ids
FROM loan_facts GROUP BY customer_id HAVING count(*) >= 5 AND count_if(late_return) >= count(*) * 0.5"""

LATE_RATE_CUBE_SQL = PREFIX + f"""SELECT customer_education, customer_occupation, portland_postal_code, book_pages_range,
CAST(GROUPING(customer_education, customer_occupation, portland_postal_code, book_pages_range) AS INTEGER) AS level,
{_RATE} FROM loan_facts
GROUP BY CUBE (customer_education, customer_occupation, portland_postal_code, book_pages_range)"""

CUSTOMER_LATE_HISTORY_SQL = PREFIX + """SELECT customer_id, CAST(count(*) AS BIGINT) AS loans,
CAST(count_if(late_return) AS BIGINT) AS late_loans, count_if(late_return) / count(*) AS proportion_late,
max(date_diff) AS max_days, max(date_checkout) AS last_checkout FROM loan_facts GROUP BY customer_id"""

BOOK_LATE_HISTORY_SQL = PREFIX + """SELECT book_id, CAST(count(*) AS BIGINT) AS loans,
CAST(count_if(late_return) AS BIGINT) AS late_loans, count_if(late_return) / count(*) AS proportion_late,
avg(date_diff) AS mean_days FROM loan_facts GROUP BY book_id"""

PAGES_SUMMARY_SQL = PREFIX + """SELECT min(book_pages) AS min, quantile_cont(book_pages, 0.25) AS q1,
quantile_cont(book_pages, 0.5) AS median, quantile_cont(book_pages, 0.75) AS q3, avg(book_pages) AS mean,
max(book_pages) AS max, CAST(count_if(book_pages IS NULL) AS BIGINT) AS missing FROM loan_facts"""

LOAN_DAYS_QUANTILES_BY_PAGES_SQL = PREFIX + """SELECT book_pages_range, CAST(count(*) AS BIGINT) AS loans,
quantile_cont(date_diff, 0.5) AS p50, quantile_cont(date_diff, 0.8) AS p80,
quantile_cont(date_diff, 0.9) AS p90, quantile_cont(date_diff, 0.95) AS p95
FROM loan_facts WHERE book_pages_range IS NOT NULL GROUP BY book_pages_range"""

LOAN_DURATION_HISTOGRAM_SQL = PREFIX + """SELECT date_diff, loans,
sum(loans) OVER (ORDER BY date_diff) / sum(loans) OVER () AS cumulative_share
FROM (SELECT date_diff, CAST(count(*) AS BIGINT) AS loans FROM loan_facts GROUP BY date_diff)"""

PAGES_BOXPLOT_STATS_SQL = PREFIX + """, q AS (SELECT late_return, quantile_cont(book_pages, 0.25) AS q1,
  quantile_cont(book_pages, 0.5) AS median, quantile_cont(book_pages, 0.75) AS q3
  FROM loan_facts WHERE book_pages IS NOT NULL GROUP BY late_return)
SELECT f.late_return, CAST(count(*) AS BIGINT) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
least(any_value(q1), min(CASE WHEN book_pages >= q1 - 1.5 * (q3 - q1) AND book_pages <= q3 + 1.5 * (q3 - q1) THEN book_pages END)) AS lower_whisker,
greatest(any_value(q3), max(CASE WHEN book_pages >= q1 - 1.5 * (q3 - q1) AND book_pages <= q3 + 1.5 * (q3 - q1) THEN book_pages END)) AS upper_whisker,
CAST(count_if(book_pages < q1 - 1.5 * (q3 - q1) OR book_pages > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM loan_facts f JOIN q USING (late_return) WHERE book_pages IS NOT NULL GROUP BY f.late_return"""

PAGES_BOXPLOT_OUTLIERS_SQL = PREFIX + """, q AS (SELECT late_return, quantile_cont(book_pages, 0.25) AS q1,
  quantile_cont(book_pages, 0.75) AS q3 FROM loan_facts WHERE book_pages IS NOT NULL GROUP BY late_return)
SELECT f.late_return, book_pages, CAST(count(*) AS BIGINT) AS rows
FROM loan_facts f JOIN q USING (late_return)
WHERE book_pages < q1 - 1.5 * (q3 - q1) OR book_pages > q3 + 1.5 * (q3 - q1) GROUP BY ALL"""

ORPHAN_CHECKOUTS_SQL = PREFIX + """, kinds AS (
  SELECT 'library' AS key_kind, c.library_id AS k, c.library_id IN (SELECT id FROM lib WHERE id IS NOT NULL) AS hit FROM ck c
  UNION ALL SELECT 'book', c.id, c.id IN (SELECT id FROM bk WHERE id IS NOT NULL) FROM ck c
  UNION ALL SELECT 'customer', c.patron_id, c.patron_id IN (SELECT id FROM cu WHERE id IS NOT NULL) FROM ck c)
SELECT key_kind, CAST(count_if(k IS NULL) AS BIGINT) AS null_rows,
CAST(count_if(k IS NOT NULL AND NOT hit) AS BIGINT) AS unmatched_rows,
CAST(count(DISTINCT CASE WHEN k IS NOT NULL AND NOT hit THEN k END) AS BIGINT) AS unmatched_keys
FROM kinds GROUP BY key_kind"""

REPEATED_CHECKOUT_ROWS_SQL = """SELECT id, patron_id, library_id, date_checkout, date_returned, CAST(count(*) AS BIGINT) AS copies
FROM checkouts GROUP BY ALL HAVING count(*) >= 2"""

LOAN_QUARANTINE_SQL = PREFIX + """, raw AS (SELECT *, row_number() OVER () AS rn FROM checkouts),
judged AS (SELECT r.id, r.patron_id, r.library_id, r.date_checkout, r.date_returned,
  CASE WHEN n.library_id IS NULL OR n.library_id NOT IN (SELECT id FROM lib WHERE id IS NOT NULL) THEN 'no_library'
       WHEN n.id IS NULL OR n.id NOT IN (SELECT id FROM bk WHERE id IS NOT NULL) THEN 'no_book'
       WHEN n.patron_id IS NULL OR n.patron_id NOT IN (SELECT id FROM cu WHERE id IS NOT NULL) THEN 'no_customer'
       WHEN n.out_d IS NULL THEN 'bad_checkout'
       WHEN n.back_d IS NULL THEN 'bad_return'
       WHEN n.back_d < n.out_d THEN 'returned_before_checkout'
       WHEN n.out_d > current_date OR n.back_d > current_date THEN 'after_as_of'
       WHEN year(n.out_d) <> 2018 THEN 'not_2018' END AS reason
  FROM raw r CROSS JOIN LATERAL (SELECT """ + f"""{_norm('r.id')} AS id, {_norm('r.patron_id')} AS patron_id,
     {_norm('r.library_id')} AS library_id, {_date(_norm('r.date_checkout'))} AS out_d,
     {_date(_norm('r.date_returned'))} AS back_d) n)
SELECT * FROM judged WHERE reason IS NOT NULL"""

ENTRY_ERRORS_BY_LIBRARY_SQL = PREFIX + """, d AS (SELECT library_id, """ + f"""
  {_date('date_checkout')} AS out_d, {_date('date_returned')} AS back_d, date_returned AS raw_back FROM ck)
SELECT d.library_id, any_value(l.library_name) AS library_name, CAST(count(*) AS BIGINT) AS loans,
CAST(count_if(out_d IS NULL) AS BIGINT) AS bad_checkout, CAST(count_if(raw_back IS NULL) AS BIGINT) AS not_returned,
CAST(count_if(raw_back IS NOT NULL AND back_d IS NULL) AS BIGINT) AS bad_return,
CAST(count_if(back_d < out_d) AS BIGINT) AS returned_before_checkout,
CAST(count_if(out_d > current_date OR back_d > current_date) AS BIGINT) AS after_as_of,
CAST(count_if(out_d IS NOT NULL AND year(out_d) <> 2018) AS BIGINT) AS outside_2018
FROM d LEFT JOIN clean_libraries l ON d.library_id = l.library_id GROUP BY d.library_id"""

DUPLICATE_DIMENSION_KEYS_SQL = """WITH dup AS (
  SELECT 'libraries' AS table_name, id, count(*) AS rows, count(DISTINCT (id, name, street_address, city, region, postal_code)) AS distinct_rows
    FROM libraries GROUP BY id HAVING count(*) >= 2
  UNION ALL SELECT 'books', id, count(*), count(DISTINCT (id, title, authors, publisher, publishedDate, categories, price, pages))
    FROM books GROUP BY id HAVING count(*) >= 2
  UNION ALL SELECT 'customers', id, count(*), count(DISTINCT (id, name, street_address, city, state, zipcode, birth_date, gender, education, occupation))
    FROM customers GROUP BY id HAVING count(*) >= 2)
SELECT table_name, id, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
CAST(CASE table_name WHEN 'libraries' THEN (SELECT count(*) FROM checkouts c WHERE c.library_id = dup.id)
                     WHEN 'books' THEN (SELECT count(*) FROM checkouts c WHERE c.id = dup.id)
                     ELSE (SELECT count(*) FROM checkouts c WHERE c.patron_id = dup.id) END AS BIGINT) AS loans
FROM dup"""

OPEN_OVERDUE_LOANS_SQL = PREFIX + f"""SELECT id AS book_id, patron_id AS customer_id, library_id,
{_date('date_checkout')} AS date_checkout, CAST(datediff('day', {_date('date_checkout')}, current_date) AS INTEGER) AS days_out
FROM ck WHERE date_returned IS NULL AND {_date('date_checkout')} <= current_date
AND datediff('day', {_date('date_checkout')}, current_date) > 28"""

CATEGORY_SPELLING_VARIANTS_SQL = PREFIX + f""", s AS (SELECT {_brackets('categories')} AS spelling, count(*) AS books
  FROM bk WHERE categories IS NOT NULL GROUP BY 1),
c AS (SELECT lower(regexp_replace(spelling, '\\s', '', 'g')) AS canonical, spelling, books FROM s)
SELECT canonical, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(books) AS BIGINT) AS books,
arg_min(spelling, (-books, spelling)) AS most_common FROM c GROUP BY canonical HAVING count(*) >= 2"""

LOAD_RAW_TABLES_SQL = PREFIX + """SELECT 'checkouts' AS table_name, CAST(count(*) AS BIGINT) AS rows,
CAST(count_if(id IS NULL) AS BIGINT) AS null_ids FROM ck
UNION ALL SELECT 'libraries', count(*), count_if(id IS NULL) FROM lib
UNION ALL SELECT 'books', count(*), count_if(id IS NULL) FROM bk
UNION ALL SELECT 'customers', count(*), count_if(id IS NULL) FROM cu"""

EDUCATION_LOGIT_FIT_SQL = PREFIX + """, keyed AS (SELECT *, md5(concat_ws('|', '123', book_id, customer_id, library_id,
    CAST(date_checkout AS VARCHAR), CAST(date_returned AS VARCHAR),
    coalesce(CAST(CAST(floor(book_pages) AS BIGINT) AS VARCHAR), ''))) AS k FROM loan_facts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY late_return ORDER BY k) AS rn,
    count(*) OVER (PARTITION BY late_return) AS n FROM keyed),
train AS (SELECT * FROM ranked WHERE rn > ceil(0.8 * n))
SELECT customer_education, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(late_return) AS BIGINT) AS late_rows,
count_if(late_return) / count(*) AS fitted_probability
FROM train WHERE customer_education IS NOT NULL GROUP BY customer_education"""


def _profile_sql() -> str:
    from lendlens.sources.exports import REQUIRED_COLUMNS

    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            t = f"trim(\"{c}\", ' ' || {_TAB})"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(count_if(\"{c}\" IS NULL) AS BIGINT) AS nulls, "
                f"CAST(count_if(\"{c}\" IS NOT NULL AND {t} IN ('', 'NA')) AS BIGINT) AS blank_or_na, "
                f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_values, "
                f"CAST(max(length(\"{c}\")) AS INTEGER) AS max_length FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()

# Job name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "loan_facts": LOAN_FACTS_SQL,
    "clean_libraries": CLEAN_LIBRARIES_SQL,
    "clean_books": CLEAN_BOOKS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "checkout_dates": CHECKOUT_DATES_SQL,
    "load_raw_tables": LOAD_RAW_TABLES_SQL,
    "late_by_pages": LATE_BY_PAGES_SQL,
    "top_late_titles": TOP_LATE_TITLES_SQL,
    "late_by_occupation_pages": LATE_BY_OCCUPATION_PAGES_SQL,
    "late_by_education_pages": LATE_BY_EDUCATION_PAGES_SQL,
    "home_area_summary": HOME_AREA_SUMMARY_SQL,
    "late_by_education_area_pages": LATE_BY_EDUCATION_AREA_PAGES_SQL,
    "late_by_category": LATE_BY_CATEGORY_SQL,
    "category_rank": CATEGORY_RANK_SQL,
    "late_by_area_pages": LATE_BY_AREA_PAGES_SQL,
    "late_by_education_occupation": LATE_BY_EDUCATION_OCCUPATION_SQL,
    "late_by_postal_pair": LATE_BY_POSTAL_PAIR_SQL,
    "late_by_publisher": LATE_BY_PUBLISHER_SQL,
    "late_by_author": LATE_BY_AUTHOR_SQL,
    "late_by_gender": LATE_BY_GENDER_SQL,
    "late_by_birth_decade": LATE_BY_BIRTH_DECADE_SQL,
    "late_by_library": LATE_BY_LIBRARY_SQL,
    "late_by_checkout_month": LATE_BY_CHECKOUT_MONTH_SQL,
    "late_by_library_month": LATE_BY_LIBRARY_MONTH_SQL,
    "late_by_weekday": LATE_BY_WEEKDAY_SQL,
    "late_by_price_band": LATE_BY_PRICE_BAND_SQL,
    "late_by_borrower_age": LATE_BY_BORROWER_AGE_SQL,
    "late_by_publication_decade": LATE_BY_PUBLICATION_DECADE_SQL,
    "late_by_title_and_branch": LATE_BY_TITLE_AND_BRANCH_SQL,
    "overdue_days_distribution": OVERDUE_DAYS_DISTRIBUTION_SQL,
    "repeat_late_borrowers": REPEAT_LATE_BORROWERS_SQL,
    "late_rate_cube": LATE_RATE_CUBE_SQL,
    "customer_late_history": CUSTOMER_LATE_HISTORY_SQL,
    "book_late_history": BOOK_LATE_HISTORY_SQL,
    "pages_summary": PAGES_SUMMARY_SQL,
    "loan_days_quantiles_by_pages": LOAN_DAYS_QUANTILES_BY_PAGES_SQL,
    "loan_duration_histogram": LOAN_DURATION_HISTOGRAM_SQL,
    "pages_boxplot_stats": PAGES_BOXPLOT_STATS_SQL,
    "pages_boxplot_outliers": PAGES_BOXPLOT_OUTLIERS_SQL,
    "orphan_checkouts": ORPHAN_CHECKOUTS_SQL,
    "repeated_checkout_rows": REPEATED_CHECKOUT_ROWS_SQL,
    "loan_quarantine": LOAN_QUARANTINE_SQL,
    "entry_errors_by_library": ENTRY_ERRORS_BY_LIBRARY_SQL,
    "duplicate_dimension_keys": DUPLICATE_DIMENSION_KEYS_SQL,
    "open_overdue_loans": OPEN_OVERDUE_LOANS_SQL,
    "category_spelling_variants": CATEGORY_SPELLING_VARIANTS_SQL,
    "raw_column_profile": RAW_COLUMN_PROFILE_SQL,
    "education_logit_fit": EDUCATION_LOGIT_FIT_SQL,
}
