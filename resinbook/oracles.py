"""DuckDB SQL stating what some jobs return, over views named after the tables.

Each statement is an independent formulation of a job's result, used by the
tests to check the Spark job.  Dates are taken at the default as-of,
2025-01-01 00:00 UTC.  Row order is not part of the comparison.
"""

TOP_CUSTOMERS = """
SELECT min(customer_name) AS customer_name, min(customer_email) AS customer_email,
       count(*) AS invoice_count, sum(total) AS total_spent
FROM invoices WHERE lower(status) = 'paid'
GROUP BY lower(customer_name), lower(customer_email)
ORDER BY total_spent DESC, lower(customer_name), lower(customer_email)
LIMIT 5
"""

INVOICE_STATS = """
SELECT count(*) AS total,
  sum(CASE WHEN lower(status)='draft' THEN 1 ELSE 0 END) AS draft,
  sum(CASE WHEN lower(status)='pending' THEN 1 ELSE 0 END) AS pending,
  sum(CASE WHEN lower(status)='paid' THEN 1 ELSE 0 END) AS paid,
  sum(CASE WHEN lower(status)='overdue' THEN 1 ELSE 0 END) AS overdue,
  sum(CASE WHEN lower(status)='cancelled' THEN 1 ELSE 0 END) AS cancelled,
  sum(CASE WHEN due_date < DATE '2025-01-01' AND lower(status) NOT IN ('paid','cancelled') THEN 1 ELSE 0 END)
    AS overdue_calculated,
  sum(total) AS total_amount,
  sum(CASE WHEN lower(status)='paid' THEN total ELSE 0 END) AS paid_amount,
  sum(CASE WHEN lower(status) NOT IN ('paid','cancelled') THEN total ELSE 0 END) AS outstanding_amount,
  sum(balance_due) AS total_balance_due,
  avg(total)::DOUBLE AS average_invoice_value,
  min(issue_date) AS first_invoice_date, max(issue_date) AS latest_invoice_date
FROM invoices
"""

INVOICE_MONTHLY = """
SELECT strftime(issue_date, '%Y-%m') AS month, count(*) AS count, sum(total) AS total
FROM invoices WHERE issue_date >= DATE '2024-07-01'
GROUP BY 1 ORDER BY 1 DESC
"""

CUSTOMER_BALANCES = """
SELECT min(customer_name) AS customer_name, min(customer_email) AS customer_email, count(*) AS invoice_count,
  sum(total) AS billed,
  coalesce(sum(CASE WHEN lower(status) <> 'cancelled' THEN balance_due END), 0) AS balance,
  coalesce(sum(CASE WHEN due_date < DATE '2025-01-01' AND balance_due > 0 AND lower(status) <> 'paid'
                    THEN balance_due END), 0) AS overdue_balance,
  min(CASE WHEN due_date < DATE '2025-01-01' AND balance_due > 0 AND lower(status) <> 'paid'
           THEN due_date END) AS oldest_due
FROM invoices GROUP BY lower(customer_name), lower(customer_email)
"""

INVOICE_OVERDUE = """
SELECT id, invoice_number, status, due_date, balance_due, (DATE '2025-01-01' - due_date)::INTEGER AS days_overdue
FROM invoices WHERE due_date < DATE '2025-01-01' AND balance_due > 0 AND lower(status) <> 'paid'
"""

INVOICE_REGISTER = """
SELECT i.id, i.invoice_number, coalesce(c.n, 0) AS item_count,
  (i.due_date - DATE '2025-01-01')::INTEGER AS days_until_due,
  CASE WHEN lower(i.status) = 'paid' THEN 'paid'
       WHEN i.due_date < DATE '2025-01-01' AND i.balance_due > 0 THEN 'overdue' ELSE i.status END
    AS calculated_status,
  strftime(i.issue_date, '%Y-%m-%d') AS formatted_issue_date,
  strftime(i.due_date, '%Y-%m-%d') AS formatted_due_date,
  strftime(i.paid_date, '%Y-%m-%d') AS formatted_paid_date,
  strftime(timezone('UTC', i.created_at), '%Y-%m-%d %H:%M') AS formatted_created_at
FROM invoices i LEFT JOIN (SELECT invoice_id, count(*) AS n FROM invoice_items GROUP BY 1) c
  ON c.invoice_id = i.id
"""

INVOICE_SEARCH = """
SELECT id, invoice_number, status, customer_email, issue_date FROM invoices
WHERE lower(status) = 'pending'
  AND (invoice_number ILIKE '%inter%' OR customer_name ILIKE '%inter%' OR customer_email ILIKE '%inter%'
       OR customer_company ILIKE '%inter%')
  AND issue_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""

PAYMENT_HISTORY = """
SELECT id, invoice_id, amount, strftime(payment_date, '%Y-%m-%d') AS formatted_payment_date,
  strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M') AS formatted_created_at,
  row_number() OVER (PARTITION BY invoice_id ORDER BY payment_date DESC, id)::INTEGER AS position
FROM invoice_payments
"""

INVOICE_MARK_VIEWED = """
SELECT i.id, coalesce(i.viewed_at, v.first_view) AS viewed_at
FROM invoices i LEFT JOIN (SELECT target_id, min(received_at) AS first_view FROM api_requests
                           WHERE kind = 'invoice_view' GROUP BY 1) v ON v.target_id = i.id
"""

NOTIFICATION_UNREAD_COUNT = """
SELECT count(*) FILTER (WHERE NOT is_read) AS count FROM quotation_notifications
"""

NOTIFICATION_FEED = """
SELECT n.id, n.notification_type, n.is_read, n.created_at, q.id AS quotation_pk, q.quotation_id, q.customer_name,
  q.total, strftime(timezone('UTC', n.created_at), '%Y-%m-%d %H:%M') AS formatted_date
FROM quotation_notifications n JOIN quotations q ON q.id = n.quotation_id
ORDER BY n.created_at DESC, n.id LIMIT 50
"""

QUOTATION_SEARCH = """
SELECT id, quotation_id, status, customer_name, created_at FROM quotations
WHERE lower(status) = 'converted'
  AND (quotation_id ILIKE '%ka%' OR customer_name ILIKE '%ka%' OR customer_email ILIKE '%ka%'
       OR customer_company ILIKE '%ka%')
  AND CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

QUOTATION_SET_NOTES = """
WITH r AS (
  SELECT target_id, seq, json_extract_string(body, '$.admin_notes') AS notes
  FROM api_requests WHERE kind = 'quotation_notes' AND json_valid(body) AND json_type(body) = 'OBJECT'),
last AS (SELECT target_id, arg_max(notes, seq) AS notes, true AS hit FROM r GROUP BY 1)
SELECT q.id, CASE WHEN last.hit THEN last.notes ELSE q.admin_notes END AS admin_notes
FROM quotations q LEFT JOIN last ON last.target_id = q.id
"""

PRODUCT_STATS = """
SELECT count(*) AS total_products,
  sum(CASE WHEN is_published THEN 1 ELSE 0 END) AS published_products,
  sum(CASE WHEN is_featured THEN 1 ELSE 0 END) AS featured_products,
  sum(CASE WHEN lower(stock_status) = 'out_of_stock' THEN 1 ELSE 0 END) AS out_of_stock_products,
  CASE WHEN count(*) > 0 THEN count(DISTINCT lower(category)) END AS total_categories,
  avg(price)::DOUBLE AS average_price, min(price) AS min_price, max(price) AS max_price,
  sum(stock_quantity) AS total_inventory
FROM products
"""

PRODUCT_CATEGORY_STATS = """
SELECT min(category) AS category, count(*) AS count, avg(price)::DOUBLE AS avg_price,
  sum(stock_quantity) AS total_stock
FROM products WHERE is_published GROUP BY lower(category)
"""

PRODUCT_RECENT = """
SELECT id, name, slug, price, is_published, created_at FROM products ORDER BY created_at DESC, id LIMIT 5
"""

PRODUCT_FEATURED = """
SELECT id, name, slug, price, created_at FROM products
WHERE is_published AND lower(stock_status) <> 'out_of_stock' AND is_featured
ORDER BY created_at DESC, id LIMIT 8
"""

PROJECT_STATS = """
SELECT count(*) AS total_projects, sum(CASE WHEN is_published THEN 1 ELSE 0 END) AS published_projects,
  sum(CASE WHEN is_featured THEN 1 ELSE 0 END) AS featured_projects,
  count(DISTINCT lower(category)) AS total_categories, avg(project_value)::DOUBLE AS average_value,
  max(project_value) AS max_value
FROM projects
"""

PROJECT_CATEGORY_COUNTS = """
SELECT min(category) AS category, count(*) AS count FROM projects WHERE is_published GROUP BY lower(category)
"""

PROJECT_ADMIN_LIST = """
SELECT id, title, slug, category, client_name, is_published, is_featured, created_at FROM projects
"""

GALLERY_STATS = """
SELECT count(*) AS total_items, sum(CASE WHEN lower(type)='video' THEN 1 ELSE 0 END) AS total_videos,
  sum(CASE WHEN lower(type)='image' THEN 1 ELSE 0 END) AS total_images, sum(views) AS total_views,
  sum(likes_count) AS total_likes, sum(downloads) AS total_downloads, avg(views)::DOUBLE AS average_views,
  CASE WHEN count(*) > 0 THEN count(DISTINCT lower(category)) END AS total_categories
FROM gallery_items WHERE is_published
"""

GALLERY_RECENT = """
SELECT id, title, slug, type, created_at FROM gallery_items WHERE is_published ORDER BY created_at DESC, id LIMIT 5
"""

GALLERY_CATEGORIES = """
SELECT 'All' AS category, count(*) AS count, sum(CASE WHEN lower(type)='video' THEN 1 ELSE 0 END) AS video_count,
  sum(CASE WHEN lower(type)='image' THEN 1 ELSE 0 END) AS image_count
FROM gallery_items WHERE is_published
UNION ALL
SELECT min(category), count(*), sum(CASE WHEN lower(type)='video' THEN 1 ELSE 0 END),
  sum(CASE WHEN lower(type)='image' THEN 1 ELSE 0 END)
FROM gallery_items WHERE is_published GROUP BY lower(category)
"""

ENGAGEMENT_ROLLUP = """
WITH ev AS (SELECT DISTINCT * FROM gallery_events),
views AS (SELECT lower(slug) AS ls, count(*) AS n FROM ev WHERE kind = 'view' GROUP BY 1),
downloads AS (SELECT gallery_id, count(*) AS n FROM ev WHERE kind = 'download' GROUP BY 1),
pairs AS (SELECT gallery_id, coalesce(session_id, ip) AS visitor, count(*) AS t
          FROM ev WHERE kind = 'like_toggle' AND gallery_id IS NOT NULL GROUP BY 1, 2),
liked AS (SELECT gallery_id, count(*) AS n FROM pairs WHERE t % 2 = 1 GROUP BY 1)
SELECT g.id, g.views + coalesce(v.n, 0) AS views, g.downloads + coalesce(d.n, 0) AS downloads,
  coalesce(l.n, 0) AS liked_pairs, g.likes_count + coalesce(l.n, 0) AS likes_count
FROM gallery_items g LEFT JOIN views v ON v.ls = lower(g.slug) LEFT JOIN downloads d ON d.gallery_id = g.id
LEFT JOIN liked l ON l.gallery_id = g.id
"""

USER_DIRECTORY = """
SELECT id, username, name, email, role, is_active, last_login, created_at FROM admin_users
"""

FOREIGN_KEY_CHECK = """
SELECT 'invoice_items' AS child_table, c.id AS child_id, c.invoice_id AS parent_key FROM invoice_items c
  WHERE c.invoice_id IS NULL OR c.invoice_id NOT IN (SELECT id FROM invoices)
UNION ALL SELECT 'invoice_payments', c.id, c.invoice_id FROM invoice_payments c
  WHERE c.invoice_id IS NULL OR c.invoice_id NOT IN (SELECT id FROM invoices)
UNION ALL SELECT 'quotation_items', c.id, c.quotation_id FROM quotation_items c
  WHERE c.quotation_id IS NULL OR c.quotation_id NOT IN (SELECT id FROM quotations)
UNION ALL SELECT 'quotation_notifications', c.id, c.quotation_id FROM quotation_notifications c
  WHERE c.quotation_id IS NULL OR c.quotation_id NOT IN (SELECT id FROM quotations)
UNION ALL SELECT 'gallery_items', c.id, c.project_id FROM gallery_items c
  WHERE c.project_id IS NOT NULL AND c.project_id NOT IN (SELECT id FROM projects)
"""

QUOTATION_TO_CASH_TRACE = """
WITH cited AS (SELECT quotation_id, min(id) AS inv FROM invoices WHERE quotation_id IS NOT NULL GROUP BY 1),
pick AS (
  SELECT q.id, q.quotation_id, q.status,
    CASE WHEN q.converted_to_invoice_id IN (SELECT id FROM invoices) THEN q.converted_to_invoice_id
         ELSE c.inv END AS invoice_id
  FROM quotations q LEFT JOIN cited c ON c.quotation_id = q.id),
pay AS (SELECT invoice_id, count(*) AS n, sum(amount) AS s FROM invoice_payments GROUP BY 1)
SELECT p.id, p.quotation_id, p.status, p.invoice_id, i.total AS invoice_total, i.balance_due AS invoice_balance,
  CASE WHEN i.id IS NOT NULL THEN coalesce(pay.n, 0) END AS payments,
  CASE WHEN i.id IS NOT NULL THEN coalesce(pay.s, 0) END AS paid_sum,
  (i.id IS NOT NULL AND i.payment_status = 'paid') AS settled
FROM pick p LEFT JOIN invoices i ON i.id = p.invoice_id LEFT JOIN pay ON pay.invoice_id = i.id
"""

# A JSON list column decoded as the jobs do: null or blank text gives [], a
# JSON array gives its elements as text, anything else gives the fallback.
_LIST = """CASE WHEN {c} IS NULL OR trim({c}) = '' THEN []::VARCHAR[]
     WHEN json_valid({c}) AND json_type(CASE WHEN json_valid({c}) THEN {c} END) = 'ARRAY'
       THEN list_transform(json_extract(CASE WHEN json_valid({c}) THEN {c} END, '$[*]')::JSON[],
                           lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE x::VARCHAR END)
     ELSE {fallback} END"""

INVOICE_DOCUMENTS = """
WITH lines AS (
  SELECT invoice_id, list({'id': id, 'sort_order': sort_order, 'item_name': item_name, 'quantity': quantity,
                           'unit_price': unit_price, 'total': total} ORDER BY sort_order, id) AS items
  FROM invoice_items GROUP BY 1),
pays AS (
  SELECT invoice_id, list({'id': id, 'payment_date': payment_date, 'amount': amount}
                          ORDER BY payment_date DESC, id) AS payments
  FROM invoice_payments GROUP BY 1)
SELECT i.id, i.invoice_number, (i.due_date - DATE '2025-01-01')::INTEGER AS days_until_due,
  coalesce(l.items, []) AS items, coalesce(p.payments, []) AS payments
FROM invoices i LEFT JOIN lines l ON l.invoice_id = i.id LEFT JOIN pays p ON p.invoice_id = i.id
"""

QUOTATION_REGISTER = """
WITH lines AS (
  SELECT quotation_id, count(*) AS n, list({'id': id, 'product_name': product_name, 'quantity': quantity,
                                          'unit_price': unit_price, 'total': total} ORDER BY id) AS items
  FROM quotation_items GROUP BY 1),
unread AS (SELECT quotation_id, count(*) AS n FROM quotation_notifications WHERE NOT is_read GROUP BY 1)
SELECT q.id, q.quotation_id, coalesce(l.n, 0) AS item_count, coalesce(u.n, 0) AS unread_count,
  (q.valid_until - DATE '2025-01-01')::INTEGER AS days_remaining,
  strftime(timezone('UTC', q.created_at), '%Y-%m-%d %H:%M') AS formatted_date,
  strftime(q.valid_until, '%Y-%m-%d') AS valid_until_formatted, coalesce(l.items, []) AS items
FROM quotations q LEFT JOIN lines l ON l.quotation_id = q.id LEFT JOIN unread u ON u.quotation_id = q.id
"""

GALLERY_ADMIN_LIST = f"""
WITH ev AS (SELECT DISTINCT * FROM gallery_events),
pairs AS (SELECT gallery_id, coalesce(session_id, ip) AS visitor, count(*) AS t
          FROM ev WHERE kind = 'like_toggle' AND gallery_id IS NOT NULL GROUP BY 1, 2),
liked AS (SELECT gallery_id, count(*) AS n FROM pairs WHERE t % 2 = 1 GROUP BY 1)
SELECT g.id, p.title AS project_title, coalesce(l.n, 0) AS actual_likes,
  CASE WHEN coalesce(l.n, 0) <> 0 THEN l.n ELSE g.likes_count END AS likes_count,
  {_LIST.format(c="g.tags", fallback="[]::VARCHAR[]")} AS tags
FROM gallery_items g LEFT JOIN projects p ON p.id = g.project_id LEFT JOIN liked l ON l.gallery_id = g.id
"""

PROJECTS_MIGRATION = """
SELECT id,
  coalesce(short_description, CASE WHEN description IS NOT NULL THEN substr(description, 1, 300) END,
           'Project description') AS short_description,
  coalesce(is_featured, false) AS is_featured, coalesce(specs, '[]') AS specs,
  coalesce(materials_used, '[]') AS materials_used, coalesce(results, '[]') AS results, coalesce(tags, '[]') AS tags
FROM projects
"""

PROJECT_PUBLISHED = f"""
WITH d AS (
  SELECT *, {_LIST.format(c="specs", fallback="NULL")} AS s, {_LIST.format(c="materials_used", fallback="NULL")} AS m
  FROM projects WHERE is_published)
SELECT id, title, slug, category, completion_date,
  CASE WHEN duration IS NULL OR duration = '' THEN '2-3 weeks' ELSE duration END AS duration,
  project_value, is_featured,
  CASE WHEN s IS NULL OR len(s) = 0 THEN ['High quality', 'Professional grade'] ELSE s END AS specs,
  CASE WHEN m IS NULL OR len(m) = 0 THEN ['Epoxy', 'Polyurethane'] ELSE m END AS materials_used
FROM d
"""

PROJECT_FEATURED = """
SELECT id, title, slug, completion_date FROM projects WHERE is_published AND is_featured
ORDER BY completion_date DESC NULLS LAST, id LIMIT 6
"""

NOTIFICATION_MARK_READ = """
SELECT n.id, n.is_read OR n.id IN (SELECT target_id FROM api_requests WHERE kind = 'notification_read'
                                                                 AND target_id IS NOT NULL)
  OR EXISTS (SELECT 1 FROM api_requests WHERE kind = 'notification_read' AND target_id IS NULL) AS is_read
FROM quotation_notifications n
"""

PRODUCT_PUBLISHED = f"""
SELECT id, name, slug, short_description, category, price, compare_at_price, sku, stock_quantity, stock_status,
  is_featured, created_at, {_LIST.format(c="features", fallback="[]::VARCHAR[]")} AS features,
  {_LIST.format(c="applications", fallback="[]::VARCHAR[]")} AS applications
FROM products WHERE is_published AND lower(stock_status) <> 'out_of_stock'
"""

_OBJ = "(CASE WHEN json_valid({c}) THEN {c} END)"
_MAP = """CASE WHEN {c} IS NULL OR trim({c}) = '' THEN MAP {{}}::MAP(VARCHAR, VARCHAR)
     WHEN json_valid({c}) AND json_type({o}) = 'OBJECT'
       THEN map_from_entries(list_transform(json_keys({o}), lambda k: {{'k': k, 'v':
            CASE WHEN json_type(json_extract({o}, '$."' || k || '"')) = 'VARCHAR'
                 THEN json_extract_string({o}, '$."' || k || '"')
                 ELSE json_extract({o}, '$."' || k || '"')::VARCHAR END}}))
     END"""

PRODUCT_ADMIN_LIST = f"""
SELECT id, name, slug,
  len(list_distinct({_LIST.format(c="gallery_images", fallback="[]::VARCHAR[]")})) AS gallery_count,
  {_LIST.format(c="features", fallback="NULL")} AS features,
  CASE WHEN features IS NOT NULL AND trim(features) <> ''
        AND NOT (json_valid(features) AND json_type(CASE WHEN json_valid(features) THEN features END) = 'ARRAY')
       THEN features END AS features_raw,
  {_LIST.format(c="applications", fallback="NULL")} AS applications,
  {_MAP.format(c="technical_specs", o=_OBJ.format(c="technical_specs"))} AS technical_specs
FROM products
"""

CUSTOMER_STATEMENTS = """
WITH counted AS (SELECT * FROM invoices WHERE lower(status) IS DISTINCT FROM 'cancelled'),
entries AS (
  SELECT lower(customer_name) AS n, lower(customer_email) AS e, 'invoice' AS entry, issue_date AS entry_date,
         id AS document_id, id AS invoice_id, total AS amount FROM counted
  UNION ALL
  SELECT lower(customer_name), lower(customer_email), 'payment', p.payment_date, p.id, i.id, -p.amount
  FROM counted i JOIN invoice_payments p ON p.invoice_id = i.id),
shown AS (SELECT lower(customer_name) AS n, lower(customer_email) AS e, min(customer_name) AS customer_name,
                 min(customer_email) AS customer_email FROM invoices GROUP BY 1, 2)
SELECT customer_name, customer_email,
       row_number() OVER w AS position, entry, entry_date, document_id, invoice_id, amount, sum(amount) OVER w AS balance
FROM entries JOIN shown ON entries.n IS NOT DISTINCT FROM shown.n AND entries.e IS NOT DISTINCT FROM shown.e
WINDOW w AS (PARTITION BY entries.n, entries.e ORDER BY entry_date, entry, document_id ROWS UNBOUNDED PRECEDING)
"""

INVOICE_RECONCILIATION = """
WITH l AS (SELECT invoice_id, sum(total - tax_amount) AS v FROM invoice_items GROUP BY 1),
p AS (SELECT invoice_id, sum(amount) AS v FROM invoice_payments GROUP BY 1),
f AS (
  SELECT i.id AS invoice_id, 'lines' AS measure, subtotal AS stored, coalesce(l.v, 0) AS expected
  FROM invoices i LEFT JOIN l ON l.invoice_id = i.id
  UNION ALL SELECT id, 'total', total, subtotal - discount_amount + coalesce(shipping_amount, 0) + tax_amount FROM invoices
  UNION ALL SELECT i.id, 'payments', amount_paid, coalesce(p.v, 0) FROM invoices i LEFT JOIN p ON p.invoice_id = i.id
  UNION ALL SELECT id, 'balance', balance_due, total - amount_paid FROM invoices)
SELECT * FROM f WHERE stored <> expected
"""

PRODUCT_SALES = """
SELECT t.product_id, strftime(i.issue_date, '%Y-%m') AS month, t.unit, p.name AS product_name,
       count(DISTINCT i.id) AS invoices, sum(t.quantity) AS quantity, sum(t.total - t.tax_amount) AS revenue
FROM invoice_items t JOIN invoices i ON i.id = t.invoice_id LEFT JOIN products p ON p.id = t.product_id
WHERE lower(i.status) NOT IN ('draft', 'cancelled')
GROUP BY ALL
"""

RELATED_PRODUCTS = """
WITH b AS (SELECT DISTINCT invoice_id, product_id FROM invoice_items WHERE product_id IN (SELECT id FROM products)),
t AS (SELECT a.product_id, b.product_id AS related_id, count(*) AS together
      FROM b a JOIN b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, related_id) AS position
FROM t QUALIFY position <= 5
"""

INVOICE_OPEN = """
WITH v AS (SELECT target_id AS id, min(received_at) AS seen FROM api_requests
           WHERE kind = 'invoice_view' AND target_id IS NOT NULL GROUP BY 1),
l AS (SELECT invoice_id, list((id, sort_order, item_name, quantity, unit_price, total) ORDER BY sort_order, id) AS items
      FROM invoice_items GROUP BY 1),
p AS (SELECT invoice_id, list((id, amount, payment_method, strftime(payment_date, '%Y-%m-%d'),
             strftime(created_at, '%Y-%m-%d %H:%M')) ORDER BY payment_date DESC, id) AS payments
      FROM invoice_payments GROUP BY 1)
SELECT v.id, i.id IS NOT NULL AS found, invoice_number, status, total, balance_due,
       due_date - DATE '2025-01-01' AS days_until_due, CASE WHEN i.id IS NOT NULL THEN coalesce(viewed_at, seen) END AS viewed_at,
       CASE WHEN i.id IS NOT NULL THEN coalesce(items, []) END AS items, CASE WHEN i.id IS NOT NULL THEN coalesce(payments, []) END AS payments
FROM v LEFT JOIN invoices i ON i.id = v.id LEFT JOIN l ON l.invoice_id = i.id LEFT JOIN p ON p.invoice_id = i.id
"""

GALLERY_ENGAGEMENT_DAILY = """
WITH e AS (SELECT DISTINCT * FROM gallery_events),
v AS (SELECT g.id, e.event_ts::DATE AS day, count(*) AS views, count(DISTINCT coalesce(session_id, ip)) AS viewers
      FROM e JOIN gallery_items g ON lower(g.slug) = lower(e.slug) WHERE e.kind = 'view' GROUP BY 1, 2),
d AS (SELECT gallery_id AS id, event_ts::DATE AS day, count(*) AS downloads FROM e WHERE kind = 'download' GROUP BY 1, 2),
t AS (SELECT gallery_id AS id, event_ts::DATE AS day,
             row_number() OVER (PARTITION BY gallery_id, coalesce(session_id, ip) ORDER BY seq) AS turn
      FROM e WHERE kind = 'like_toggle'),
l AS (SELECT id, day, sum(CASE WHEN turn % 2 = 1 THEN 1 ELSE -1 END) AS likes FROM t GROUP BY 1, 2)
SELECT id, day, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers, coalesce(downloads, 0) AS downloads,
       coalesce(likes, 0) AS likes
FROM v FULL JOIN d USING (id, day) FULL JOIN l USING (id, day) WHERE id IN (SELECT id FROM gallery_items)
"""

CUSTOMER_REGISTRY = """
WITH d AS (
  SELECT lower(trim(customer_email)) AS email, customer_name, customer_phone AS phone, customer_company AS company,
         NULL AS tax_id, created_at, 0 AS inv, id FROM quotations
  UNION ALL
  SELECT lower(trim(customer_email)), customer_name, customer_phone, customer_company, customer_tax_id, created_at, 1, id
  FROM invoices)
SELECT email,
  first(customer_name ORDER BY created_at DESC, inv DESC, id DESC, customer_name DESC) FILTER (trim(customer_name) <> ''),
  first(phone ORDER BY created_at DESC, inv DESC, id DESC, phone DESC) FILTER (trim(phone) <> ''),
  first(company ORDER BY created_at DESC, inv DESC, id DESC, company DESC) FILTER (trim(company) <> ''),
  first(tax_id ORDER BY created_at DESC, inv DESC, id DESC, tax_id DESC) FILTER (trim(tax_id) <> ''),
  count(*) FILTER (inv = 0), count(*) FILTER (inv = 1), min(created_at), max(created_at)
FROM d WHERE email <> '' GROUP BY email
"""

RECEIVABLES_HISTORY = """
WITH i AS (SELECT * FROM invoices WHERE lower(status) <> 'cancelled'),
p AS (SELECT p.invoice_id, p.payment_date, p.amount FROM invoice_payments p JOIN i ON i.id = p.invoice_id),
m AS (SELECT unnest(generate_series(date_trunc('month', (SELECT least((SELECT min(issue_date) FROM i), (SELECT min(payment_date) FROM p)))),
                                    TIMESTAMP '2024-12-01', INTERVAL 1 MONTH))::DATE AS first_day),
e AS (SELECT strftime(first_day, '%Y-%m') AS month, last_day(first_day) AS day FROM m),
late AS (
  SELECT e.day, i.id, i.total - coalesce((SELECT sum(amount) FROM p WHERE p.invoice_id = i.id AND p.payment_date <= e.day), 0) AS excess
  FROM e JOIN i ON i.issue_date <= e.day AND i.due_date < e.day)
SELECT month,
  coalesce((SELECT sum(total) FROM i WHERE strftime(issue_date, '%Y-%m') = month), 0),
  coalesce((SELECT sum(amount) FROM p WHERE strftime(payment_date, '%Y-%m') = month), 0),
  coalesce((SELECT sum(total) FROM i WHERE issue_date <= e.day), 0) - coalesce((SELECT sum(amount) FROM p WHERE payment_date <= e.day), 0),
  coalesce((SELECT sum(excess) FROM late WHERE late.day = e.day AND excess > 0), 0),
  (SELECT count(*) FROM late WHERE late.day = e.day AND excess > 0)
FROM e
"""

RESENT_REQUESTS = """
WITH a AS (SELECT *, lag(received_at) OVER w AS previous FROM api_requests WINDOW w AS (PARTITION BY kind, target_id, body ORDER BY seq)),
b AS (SELECT *, coalesce(abs(epoch_us(received_at) - epoch_us(previous)) <= 10000000, false) AS again FROM a),
c AS (SELECT *, sum(CASE WHEN again THEN 0 ELSE 1 END) OVER (PARTITION BY kind, target_id, body ORDER BY seq) AS series FROM b)
SELECT seq, kind, target_id, first_seq, n - 1 FROM (
  SELECT *, min(seq) OVER w AS first_seq, row_number() OVER w AS n FROM c
  WINDOW w AS (PARTITION BY kind, target_id, body, series ORDER BY seq))
WHERE again
"""

GALLERY_VISITS = """
WITH a AS (SELECT *, coalesce(session_id, ip) AS visitor FROM (SELECT DISTINCT * FROM gallery_events)
           WHERE kind IN ('view', 'download', 'like_toggle')),
b AS (SELECT *, row_number() OVER () AS event, lag(event_ts) OVER (PARTITION BY visitor ORDER BY event_ts, seq) AS previous FROM a),
c AS (SELECT *, sum(CASE WHEN epoch_us(event_ts) - epoch_us(previous) <= 1800000000 THEN 0 ELSE 1 END)
             OVER (PARTITION BY visitor ORDER BY event_ts, seq) AS visit FROM b),
m AS (SELECT c.visitor, c.visit, c.event_ts, c.seq, g.id FROM c JOIN (SELECT DISTINCT id, slug FROM gallery_items) g
      ON (c.kind = 'view' AND lower(c.slug) = lower(g.slug)) OR (c.kind <> 'view' AND c.gallery_id = g.id)),
t AS (SELECT visitor, visit, count(DISTINCT id) AS items, first(id ORDER BY event_ts, seq, id) AS landing_id FROM m GROUP BY ALL)
SELECT visitor, min(event_ts), max(event_ts), count(*) FILTER (kind = 'view'), count(*) FILTER (kind = 'download'),
  count(*) FILTER (kind = 'like_toggle'), coalesce(any_value(items), 0), any_value(landing_id)
FROM c LEFT JOIN t USING (visitor, visit) GROUP BY visitor, visit
"""

ORACLE_SQL: dict[str, str] = {
    "top_customers": TOP_CUSTOMERS,
    "invoice_stats": INVOICE_STATS,
    "invoice_monthly": INVOICE_MONTHLY,
    "customer_balances": CUSTOMER_BALANCES,
    "invoice_overdue": INVOICE_OVERDUE,
    "invoice_register": INVOICE_REGISTER,
    "invoice_search": INVOICE_SEARCH,
    "payment_history": PAYMENT_HISTORY,
    "invoice_mark_viewed": INVOICE_MARK_VIEWED,
    "notification_unread_count": NOTIFICATION_UNREAD_COUNT,
    "notification_feed": NOTIFICATION_FEED,
    "quotation_search": QUOTATION_SEARCH,
    "quotation_set_notes": QUOTATION_SET_NOTES,
    "product_stats": PRODUCT_STATS,
    "product_category_stats": PRODUCT_CATEGORY_STATS,
    "product_recent": PRODUCT_RECENT,
    "product_featured": PRODUCT_FEATURED,
    "project_stats": PROJECT_STATS,
    "project_category_counts": PROJECT_CATEGORY_COUNTS,
    "project_admin_list": PROJECT_ADMIN_LIST,
    "gallery_stats": GALLERY_STATS,
    "gallery_recent": GALLERY_RECENT,
    "gallery_categories": GALLERY_CATEGORIES,
    "engagement_rollup": ENGAGEMENT_ROLLUP,
    "user_directory": USER_DIRECTORY,
    "foreign_key_check": FOREIGN_KEY_CHECK,
    "quotation_to_cash_trace": QUOTATION_TO_CASH_TRACE,
    "invoice_documents": INVOICE_DOCUMENTS,
    "quotation_register": QUOTATION_REGISTER,
    "gallery_admin_list": GALLERY_ADMIN_LIST,
    "projects_migration": PROJECTS_MIGRATION,
    "project_published": PROJECT_PUBLISHED,
    "project_featured": PROJECT_FEATURED,
    "notification_mark_read": NOTIFICATION_MARK_READ,
    "product_published": PRODUCT_PUBLISHED,
    "product_admin_list": PRODUCT_ADMIN_LIST,
    "customer_statements": CUSTOMER_STATEMENTS,
    "invoice_reconciliation": INVOICE_RECONCILIATION,
    "product_sales": PRODUCT_SALES,
    "related_products": RELATED_PRODUCTS,
    "invoice_open": INVOICE_OPEN,
    "gallery_engagement_daily": GALLERY_ENGAGEMENT_DAILY,
    "customer_registry": CUSTOMER_REGISTRY,
    "receivables_history": RECEIVABLES_HISTORY,
    "resent_requests": RESENT_REQUESTS,
    "gallery_visits": GALLERY_VISITS,
}
