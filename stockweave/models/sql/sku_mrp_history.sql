-- uses: mrp_versions
SELECT * REPLACE (mrp::DOUBLE AS mrp) FROM mrp_versions
