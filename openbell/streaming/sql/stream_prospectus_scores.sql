-- uses: tone_ratios, fog_readability
SELECT t.*, f.gunning_fog FROM tone_ratios t JOIN fog_readability f USING (file_name)
