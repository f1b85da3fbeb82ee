"""Query plans over the lake: builds, reports and analytical queries."""
