-- uses: scatter_axes
SELECT
    panel,
    axis,
    bin_no::INT AS bin_no,
    if(bin_no >= 0, low + bin_no * (high - low) / 60, NULL) AS bin_low,
    if(bin_no < 60, low + (bin_no + 1) * (high - low) / 60, NULL) AS bin_high
FROM (SELECT DISTINCT panel, axis, low, high FROM scatter_axes), range(-1, 61) AS bins (bin_no)
