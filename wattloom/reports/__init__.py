"""Reports on feed quality, voltages, output, prices and studies."""
