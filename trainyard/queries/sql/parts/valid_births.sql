FROM $placed_births WHERE valid AND split <> 'none'
