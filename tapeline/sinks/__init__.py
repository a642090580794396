"""Writers for chart stores, search stores and the console."""
