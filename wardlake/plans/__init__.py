"""Composed jobs over the sources.

silver      full and light cleaning profiles, loads that write and read back with row counts
store       silver stored once per session and raw-input version for the reports
warehouse   reporting views, dimensions, both fact grains, SQL view publishing
reports     early warning, epidemic tracking and the check queries
kpis        dashboard measures, breakdowns, occupancy, linkage, quantiles, readmissions, outliers
quality     NULL profile, rule-by-rule rejections, duplicates, date-format hits, billing quality, previews
disease     landed API responses: snapshots, daily extract, history, new cases, fetch health, mortality
export      CSV and Parquet copies of silver, read back
models      length-of-stay model and admissions forecast
operations  bed occupancy, mortality, revenue by department, patient experience
star        the star schema with integer keys, over repeated loads
research    de-identified admissions
outbreaks   weeks with unusually many admissions of a condition
no_shows    the risk of a missed appointment
discharges  the risk that a discharged patient is soon back
infections  clusters of infectious stays through shared wards and moved patients
sql/        DuckDB reference SQL per query (see reference_sql)
"""
