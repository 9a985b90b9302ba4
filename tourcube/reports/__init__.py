"""Dashboard tiles and analytical reports over the marts."""
