"""nestrec: a PySpark recommendation and activity-analytics engine for property listings.

Clickstream events and a catalogue of geolocated listings become per-user action rows,
explicit ratings, matrix-factorisation models, in-zone recommendations, listing
similarities and geographic heatmaps. Everything is a DataFrame or Structured
Streaming job; see the README for the module map.
"""

__version__ = "0.1.0"
