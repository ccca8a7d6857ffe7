"""DataFrame-to-DataFrame operators. Every group, window and join includes
``stationcode``, so one plan serves every station."""
