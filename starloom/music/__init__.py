"""Music service analytics: the song-play star schema, keyed lookup tables and event log reports."""
