"""Reusable DataFrame transformations.

cleaning    renames, name cleaning, whole-row deduplication, NULL rules, ranges, date-pattern choice, stay
occupancy   nightly occupancy from +1/-1 stay events and a running sum per unit
linkage     chains of years per key (gaps and islands) for linking admissions into patients
episodes    chains of one patient's stays with only short breaks between them
chains      rows that follow each other closely in time, for any key
components  connected components of links between ids
quantiles   exact quantiles from per-value histograms; approximate quantiles from mergeable sketches
copies      removal of records sent again with values missing
latest      the latest version of each key by a precedence order (order-independent upserts)
joins       broadcast of lookup tables behind a row-count check, joins in which NULL equals NULL
"""
