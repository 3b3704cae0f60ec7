"""DuckDB SQL that states what each rental query returns. The tests compare the two."""

_PAYMENT_INVENTORY_JOIN = """
    film_payments p JOIN film_rentals r ON p.rental_id = r.rental_id
    JOIN film_inventory i ON r.inventory_id = i.inventory_id
"""
_SALES = f"""(
    SELECT p.*, i.film_id, i.store_id, day(payment_date)::INT AS day,
           month(payment_date)::INT AS month, title, rating, c.district, c.city, c.country,
           s.country AS store_country
    FROM {_PAYMENT_INVENTORY_JOIN} JOIN film_titles f ON i.film_id = f.film_id
    JOIN film_stores s ON i.store_id = s.store_id
    JOIN film_customers c ON p.customer_id = c.customer_id
)"""
_TOTAL_AMOUNT = "sum(amount)::DECIMAL(18,2)"

# This leaves out ``sales_key``, which may be dealt out in any order.
RENTAL_STAR_BUILD = f"""
    SELECT strftime(payment_date, '%Y%m%d')::INT AS date_key, customer_id AS customer_key,
           film_id AS movie_key, store_id AS store_key, amount::DECIMAL(18,2) AS sales_amount
    FROM {_SALES}
"""

RENTAL_REFUSED_PAYMENTS = """
    SELECT p.*, CASE WHEN c.customer_id IS NULL THEN 'customer'
                     WHEN r.rental_id IS NULL THEN 'rental' WHEN i.inventory_id IS NULL THEN 'copy'
                     WHEN f.film_id IS NULL THEN 'film' WHEN s.store_id IS NULL THEN 'store'
                END AS missing
    FROM film_payments p LEFT JOIN film_customers c ON p.customer_id = c.customer_id
    LEFT JOIN film_rentals r ON p.rental_id = r.rental_id
    LEFT JOIN film_inventory i ON r.inventory_id = i.inventory_id
    LEFT JOIN film_titles f ON i.film_id = f.film_id
    LEFT JOIN film_stores s ON i.store_id = s.store_id
    WHERE missing IS NOT NULL
"""

RENTAL_DIM_DATE = """
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, year(d)::INT AS year,
           quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
           week(d)::INT AS week, isodow(d) IN (6, 7) AS is_weekend
    FROM (SELECT DISTINCT payment_date::DATE AS d FROM film_payments)
"""

RENTAL_DIM_MOVIE = r"""
    SELECT film_id AS movie_key, film_id, title, description, release_year,
           film_language AS language, original_language, rental_duration, length, rating,
           '{' || array_to_string([
               CASE WHEN x IS NULL THEN 'NULL'
                    WHEN lower(x) IN ('', 'null') OR regexp_matches(x, '[ \t\n\v\f\r,{}"\\]')
                    THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
                    ELSE x END
               FOR x IN special_features], ',') || '}' AS special_features
    FROM film_titles
"""

RENTAL_DIM_CUSTOMER = """
    SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, address,
           address2, district, city, country, postal_code, phone, active, create_date,
           DATE '2017-07-15' AS start_date, DATE '2017-07-15' AS end_date
    FROM film_customers
"""

REVENUE_CUBOID_TOP = f"""
    SELECT day, rating, city, {_TOTAL_AMOUNT} AS revenue FROM {_SALES} GROUP BY ALL
    ORDER BY revenue DESC, city DESC, day, rating NULLS LAST LIMIT 20
"""

REVENUE_SLICE = f"""
    SELECT day, rating, city, {_TOTAL_AMOUNT} AS revenue FROM {_SALES} WHERE rating = 'PG-13'
    GROUP BY ALL ORDER BY revenue DESC, city DESC, day LIMIT 20
"""

REVENUE_DICE = f"""
    SELECT day, rating, city, {_TOTAL_AMOUNT} AS revenue FROM {_SALES}
    WHERE rating IN ('PG', 'PG-13') AND city IN ('Quillhaven', 'Ostrevane') AND day IN (1, 15, 30)
    GROUP BY ALL
"""

REVENUE_ROLL_UP = f"""
    SELECT day, rating, country, {_TOTAL_AMOUNT} AS revenue FROM {_SALES} GROUP BY ALL
    ORDER BY revenue DESC, country, day, rating NULLS LAST LIMIT 20
"""

REVENUE_DRILL_DOWN = f"""
    SELECT day, rating, district, {_TOTAL_AMOUNT} AS revenue FROM {_SALES} GROUP BY ALL
    ORDER BY revenue DESC, district, day, rating NULLS LAST LIMIT 20
"""

REVENUE_GROUPING_SETS = f"""
    SELECT grouping(month, country)::INT AS grouping_level, month, country, {_TOTAL_AMOUNT} AS revenue
    FROM {_SALES} GROUP BY CUBE (month, country) HAVING count(*) > 0
"""

REVENUE_CUBE = f"""
    SELECT grouping(month, store_country)::INT AS grouping_level, month,
           store_country AS country, {_TOTAL_AMOUNT} AS revenue
    FROM {_SALES} GROUP BY CUBE (month, store_country) HAVING count(*) > 0
"""
REVENUE_CUBE_FROM_STAR = REVENUE_CUBE

REVENUE_TITLE_CITY_MONTH = f"""
    SELECT title, month, city, {_TOTAL_AMOUNT} AS revenue FROM {_SALES} GROUP BY ALL
"""

REVENUE_FILM_CUSTOMER_MONTH = f"""
    SELECT f.film_id, title, c.customer_id, city, month(payment_date)::INT AS month,
           {_TOTAL_AMOUNT} AS revenue
    FROM {_PAYMENT_INVENTORY_JOIN} JOIN film_titles f ON i.film_id = f.film_id
    JOIN film_customers c ON p.customer_id = c.customer_id GROUP BY ALL
"""

TOP_GROSSING_TITLES = f"""
    SELECT film_id, title, {_TOTAL_AMOUNT} AS revenue FROM {_PAYMENT_INVENTORY_JOIN} JOIN film_titles USING (film_id)
    GROUP BY ALL ORDER BY revenue DESC, film_id LIMIT 10
"""

TOP_GROSSING_CITIES = f"""
    SELECT city, {_TOTAL_AMOUNT} AS revenue FROM film_payments JOIN film_customers USING (customer_id)
    GROUP BY city ORDER BY revenue DESC, city LIMIT 10
"""

TOP_CUSTOMER_DISTRICTS = """
    SELECT district, count(address) AS addresses FROM film_customers
    GROUP BY district ORDER BY addresses DESC, district LIMIT 10
"""

_FILM_CATEGORIES = """(
    SELECT film_id, unnest(list_distinct(categories)) AS category FROM film_titles
)"""

REVENUE_BY_CATEGORY = f"""
    SELECT category, {_TOTAL_AMOUNT} AS total_sales
    FROM {_PAYMENT_INVENTORY_JOIN} JOIN {_FILM_CATEGORIES} USING (film_id) GROUP BY category
"""

REVENUE_BY_STORE = f"""
    SELECT store_id, city || ',' || country AS store,
           s.manager.first_name || ' ' || s.manager.last_name AS manager, {_TOTAL_AMOUNT} AS total_sales
    FROM {_PAYMENT_INVENTORY_JOIN} JOIN film_stores s USING (store_id) GROUP BY 1, 2, 3
"""

PAYMENT_RANGE_PARTITIONS = """
    SELECT *, strftime(payment_date, '%Y-%m') AS partition_month FROM film_payments
    WHERE payment_date >= '2017-01-01' AND payment_date < '2017-07-01'
"""

RENTAL_CONTACT_LISTS = """
    SELECT 'customer' AS kind, customer_id AS id, store_id, first_name || ' ' || last_name AS name,
           address, postal_code AS zip_code, phone, city, country,
           if(activebool, 'active', '') AS notes
    FROM film_customers
    UNION ALL
    SELECT 'staff', manager_staff_id, store_id, manager.first_name || ' ' || manager.last_name,
           manager.address, manager.postal_code, manager.phone, manager.city, manager.country, NULL
    FROM film_stores WHERE manager IS NOT NULL
"""

CUSTOMER_BALANCE = """
    WITH fees AS (
        SELECT customer_id, sum(rental_rate) AS rent,
               sum(greatest(floor((epoch_us(return_date) - epoch_us(rental_date)) / 86400e6)
                            - rental_duration, 0)) AS late
        FROM film_rentals JOIN film_inventory USING (inventory_id) JOIN film_titles USING (film_id)
        WHERE rental_date <= '2017-06-01' GROUP BY customer_id
    ), credits AS (
        SELECT customer_id, sum(amount) AS paid FROM film_payments
        WHERE payment_date <= '2017-06-01' GROUP BY customer_id
    )
    SELECT customer_id, coalesce(rent, 0)::DECIMAL(18,2) AS rental_fees,
           coalesce(late, 0)::DECIMAL(18,2) AS late_fees,
           coalesce(paid, 0)::DECIMAL(18,2) AS payments,
           (rental_fees + late_fees - payments)::DECIMAL(18,2) AS balance
    FROM film_customers LEFT JOIN fees USING (customer_id) LEFT JOIN credits USING (customer_id)
"""

REWARDS_REPORT = f"""
    SELECT customer_id, store_id, first_name, last_name, email, count(*) AS purchases,
           {_TOTAL_AMOUNT} AS total_amount
    FROM film_payments JOIN film_customers USING (customer_id)
    WHERE strftime(payment_date, '%Y-%m') = '2017-04'
    GROUP BY ALL HAVING purchases > 3 AND total_amount > 15
"""

INVENTORY_STATUS = """
    SELECT inventory_id, film_id, store_id, holder IS NULL AS in_stock,
           holder AS held_by_customer_id
    FROM (
        SELECT *, (SELECT customer_id FROM film_rentals r
                   WHERE r.inventory_id = i.inventory_id AND return_date IS NULL
                   ORDER BY rental_date DESC, rental_id DESC LIMIT 1) AS holder
        FROM film_inventory i
    )
"""

FILM_STOCK_BY_STORE = f"""
    SELECT film_id, store_id, count(*) FILTER (in_stock) AS copies_in_stock,
           count(*) FILTER (NOT in_stock) AS copies_out
    FROM ({INVENTORY_STATUS}) GROUP BY ALL
"""

FILM_COPIES_IN_STOCK = f"""
    SELECT film_id, store_id, inventory_id FROM ({INVENTORY_STATUS}) WHERE in_stock
"""

_FILM_ACTORS = """(
    SELECT film_id, title, film_language, position, entry.*
    FROM (SELECT *, unnest(actors) AS entry, generate_subscripts(actors, 1)::INT AS position
          FROM film_titles)
)"""

FILM_CAST_LIST = f"""
    WITH names AS (
        SELECT film_id, first_name || ' ' || last_name AS plain,
               upper(first_name[1]) || lower(first_name[2:])
                   || upper(last_name[1]) || lower(last_name[2:]) AS capitalized
        FROM {_FILM_ACTORS} WHERE plain IS NOT NULL
    ), casts AS (
        SELECT film_id, string_agg(plain, ', ' ORDER BY plain) AS actors,
               string_agg(capitalized, ', ' ORDER BY capitalized) AS actors_capitalized
        FROM names GROUP BY film_id
    )
    SELECT film_id, category, title, description, rental_rate AS price, length, rating,
           casts.actors, actors_capitalized
    FROM film_titles JOIN casts USING (film_id) JOIN {_FILM_CATEGORIES} USING (film_id)
"""

ACTOR_FILM_INFO = f"""
    SELECT actor_id, first_name, last_name, string_agg(entry, ', ' ORDER BY entry) AS film_info
    FROM (
        SELECT actor_id, first_name, last_name,
               category || ': ' || string_agg(title, ', ' ORDER BY title) AS entry
        FROM (SELECT DISTINCT * EXCLUDE (position) FROM {_FILM_ACTORS} WHERE actor_id IS NOT NULL)
        LEFT JOIN {_FILM_CATEGORIES} USING (film_id)
        GROUP BY actor_id, first_name, last_name, category
    ) GROUP BY ALL
"""

FILM_CAST_NORMAL_FORMS = f"""
    SELECT film_id, position, title, language_id, film_language, actor_id, first_name, last_name
    FROM {_FILM_ACTORS} JOIN (
        SELECT DISTINCT film_language, dense_rank() OVER (ORDER BY film_language) AS language_id
        FROM film_titles
    ) USING (film_language)
"""

FILM_FULLTEXT_SEARCH = r"""
    SELECT film_id, title, description FROM film_titles
    WHERE list_has_all(
        regexp_extract_all(lower(concat_ws(' ', title, description)), '[\pL\p{Nd}]+'),
        ['fate', 'harbor']
    )
"""

DATABASE_ROUND_TRIP = "SELECT * FROM film_rentals"
