"""Sources: fixed-schema table readers, text lines and stream replay."""
