-- DuckDB: the managed views, and their number. The two literals are the default Ownership.
SELECT table_name, table_owner, count(*) OVER () AS total_views
FROM warehouse_views
WHERE table_schema = 'ETHEREUM_CONTRACTS' AND table_owner LIKE 'ABI_VIEW_MANAGER_%'
