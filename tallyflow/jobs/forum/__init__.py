"""Forum posts: keyword search, exports, word statistics and topics."""
