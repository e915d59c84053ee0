"""DataFrame operators: cleaning, filters, sales reports, RFM, clustering, profiling."""
