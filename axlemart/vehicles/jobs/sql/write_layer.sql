SELECT * FROM scan_layer
