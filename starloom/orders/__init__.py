"""Parts wholesaler data: the order star schema in two layouts, reports, bulk loads and reviews."""
